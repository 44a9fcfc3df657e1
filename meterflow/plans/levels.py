"""NumPy level method for the offline dynamic plan over a whole period.

Used inside an Arrow-batched pandas UDF: each row carries one period's demand array, so the work per
row is bounded by the period length, and rows are spread over all tasks.
"""

from __future__ import annotations

import numpy as np


def dynamic_plan(y, p: float, a: float, b: float, scale: float = 10.0) -> np.ndarray:
    """Pointwise least plan ``x >= 0`` of minimum cost ``sum p*x + a*max(0, y-x) + b*|x - x_prev|``.

    Prices are scaled so that one-decimal prices become integers and the tie tests are exact.
    Vectorised across levels: two passes over the slots, each a NumPy operation over all levels.
    """
    y = np.asarray(y, dtype=float)
    n = y.shape[0]
    levels = np.unique(y[y > 0])
    if n == 0 or levels.size == 0:
        return np.zeros(n)
    ps, as_, bs = round(p * scale, 9), round(a * scale, 9), round(b * scale, 9)
    g = ps - as_ * (y[:, None] >= levels[None, :])
    for t in range(n - 2, -1, -1):
        g[t] += np.maximum(np.minimum(g[t + 1], bs), -bs)
    on, stay = g < -bs, g < bs  # switched on in any case, or kept on
    for t in range(1, n):
        on[t] |= on[t - 1] & stay[t]
    highest = levels.size - 1 - on[:, ::-1].argmax(axis=1)
    return np.where(on.any(axis=1), levels[highest], 0.0)


def plan_cost(x, y, p: float, a: float, b: float) -> float:
    """Cost of plan ``x`` against ``y`` from ``x_0 = 0``, summed slot by slot."""
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    terms = p * x + a * np.maximum(0.0, y - x) + b * np.abs(np.diff(x, prepend=0.0))
    return float(terms.cumsum()[-1]) if len(terms) else 0.0


def gradient_costs(y, steps: np.ndarray, p: float, a: float, b: float) -> np.ndarray:
    """Cost of the gradient plan for every step size in ``steps`` at once (one pass over the slots).

    Same recursion and operation order as the SQL fold: ``x_1 = 0``,
    ``x_{t+1} = x_t - step*((p - a*[y_t > x_t]) + (b if x_t > x_{t-1} else -b))``.
    """
    steps = np.asarray(steps, dtype=float)
    x = np.zeros_like(steps)
    prev = np.zeros_like(steps)
    acc = np.zeros_like(steps)
    for v in np.asarray(y, dtype=float):
        acc = acc + (p * x + a * np.maximum(0.0, v - x) + b * np.abs(x - prev))
        g = (p - a * (v > x)) + np.where(x > prev, b, -b)
        prev, x = x, x - steps * g
    return acc


def window_plans(f, horizon: int, n: int, p: float, a: float, b: float, scale: float = 10.0) -> np.ndarray:
    """Cheapest plan (pointwise least) of every window ``f[s:s+horizon]``, ``s = 0..n-1``, from state 0."""
    f = np.asarray(f, dtype=float)
    idx = np.arange(n)[:, None] + np.arange(horizon)[None, :]
    inside = idx < f.shape[0]
    return plans_of_windows(np.where(inside, f[np.minimum(idx, f.shape[0] - 1)], np.nan), inside, p, a, b, scale)


def plans_of_windows(win: np.ndarray, inside: np.ndarray, p: float, a: float, b: float, scale: float = 10.0) -> np.ndarray:
    """Cheapest plan (pointwise least) of each row of forecasts, from state 0; slots not ``inside`` are left out.

    Vectorised over windows and levels: each window's own positive values are its candidate levels
    (repeats give the same answer), and the backward and forward passes are ``horizon`` NumPy steps
    over an ``n x horizon`` array. Returns an ``n x horizon`` array.
    """
    n, horizon = win.shape
    lev = np.where(win > 0, win, np.nan)
    has = ~np.isnan(lev)
    ps, as_, bs = round(p * scale, 9), round(a * scale, 9), round(b * scale, 9)
    g = np.zeros((n, horizon, horizon))
    nxt = np.zeros((n, horizon))
    for t in range(horizon - 1, -1, -1):
        served = win[:, t][:, None] >= lev
        step = ps - as_ * served + np.clip(nxt, -bs, bs)
        nxt = np.where(inside[:, t][:, None], step, 0.0)
        g[:, t, :] = nxt
    on = np.zeros((n, horizon), dtype=bool)
    plan = np.zeros((n, horizon))
    for t in range(horizon):
        on = np.where(on, g[:, t, :] < bs, g[:, t, :] < -bs) & has
        plan[:, t] = np.where(on, lev, 0.0).max(axis=1)
    return np.where(inside, plan, 0.0)


def receding(f, horizon: int, n: int, p: float, a: float, b: float) -> np.ndarray:
    """First decision of each window plan: the receding-horizon plan of ``n`` slots."""
    return window_plans(f, horizon, n, p, a, b)[:, 0]


def committed(f, horizon: int, commitment: int, n: int, p: float, a: float, b: float) -> np.ndarray:
    """Slot ``t`` averages the decisions for ``t`` of the windows from ``max(0, t-v+1)`` to ``t``,
    always divided by ``v``."""
    plans = window_plans(f, horizon, n, p, a, b)
    return committed_from(plans, commitment, n)


def committed_from(plans: np.ndarray, commitment: int, n: int) -> np.ndarray:
    x = np.zeros(n)
    for back in range(commitment):
        # windows starting ``back`` slots before t contribute their decision at offset ``back``
        if back >= plans.shape[1]:
            break
        x[back:] += plans[: n - back, back]
    return x / commitment


def plan_costs_rows(x: np.ndarray, y: np.ndarray, p: float, a: float, b: float) -> np.ndarray:
    """Cost of each row plan of ``x`` (rows x slots) against the matching rows of ``y``, from state 0."""
    prev = np.concatenate([np.zeros((x.shape[0], 1)), x[:, :-1]], axis=1)
    terms = p * x + a * np.maximum(0.0, y - x) + b * np.abs(x - prev)
    acc = np.zeros(x.shape[0])
    for t in range(x.shape[1]):
        acc = acc + terms[:, t]
    return acc


def gradient_rows(y: np.ndarray, step: float, p: float, a: float, b: float) -> np.ndarray:
    """Gradient plans for each row of ``y`` (rows x slots), from ``x_1 = 0``."""
    x = np.zeros(y.shape[0])
    prev = np.zeros(y.shape[0])
    out = np.zeros_like(y)
    for t in range(y.shape[1]):
        out[:, t] = x
        g = (p - a * (y[:, t] > x)) + np.where(x > prev, b, -b)
        prev, x = x, x - step * g
    return out


def window_costs(y, f, size: int, step: float, receding_horizon: int, committed_horizon: int, commitment: int,
                 p: float, a: float, b: float) -> np.ndarray:
    """Offline, gradient, receding and committed cost of every ``size``-slot window (stride 1).

    Each window is its own period from state 0, scored on its own slots against demand. Receding
    decisions and committed window plans come from the whole period's forecast (looking past the
    window where a policy needs to). Returns a ``windows x 4`` array.
    """
    y = np.asarray(y, dtype=float)
    n = y.shape[0]
    k = n - size + 1
    idx = np.arange(k)[:, None] + np.arange(size)[None, :]
    yw = y[idx]
    offline = plan_costs_rows(window_plans(y, size, k, p, a, b), yw, p, a, b)
    gradient = plan_costs_rows(gradient_rows(yw, step, p, a, b), yw, p, a, b)
    rx = receding(f, receding_horizon, n, p, a, b)
    receding_cost = plan_costs_rows(rx[idx], yw, p, a, b)
    plans = window_plans(f, committed_horizon, n, p, a, b)
    cx = np.zeros((k, size))
    for t in range(size):
        for s in range(t + 1):
            if t - s < commitment and t - s < plans.shape[1]:
                cx[:, t] += plans[np.arange(k) + s, t - s]
    cx = cx / commitment
    committed_cost = plan_costs_rows(cx, yw, p, a, b)
    return np.stack([offline, gradient, receding_cost, committed_cost], axis=1)


def shifted_window_costs(f, size: int, step: float, receding_horizon: int, committed_horizon: int, commitment: int,
                         p: float, a: float, b: float) -> np.ndarray:
    """Window costs by the arithmetic of the first published comparison; same columns as ``window_costs``.

    Everything is scored against the forecast, from its second slot on. All windows reuse the gradient plan of the first.
    The gradient and offline plans are scored one slot after the others, the offline plan serves demand of two slots
    before, and both pay for switching within the shortfall. Forecasts that end within a window are left out of its plan.
    """
    f = np.asarray(f, dtype=float)
    k = len(f) - committed_horizon + 1  # windows start at slots 2 .. k + 1
    first = np.arange(1, k + 1)
    own, later = (f[np.minimum(first[:, None] + np.arange(size) + shift, len(f) - 1)] for shift in (0, 1))

    def late_costs(x: np.ndarray) -> np.ndarray:
        switch = np.abs(np.diff(x, axis=1, prepend=0.0))
        return (p * x + a * np.maximum(0.0, later - x + b * switch)).sum(axis=1)

    gradient = np.tile(gradient_rows(f[None, 1 : size + 1], step, p, a, b), (k, 1))
    offline = np.column_stack([np.zeros(k), window_plans(f, size - 1, k + 1, p, a, b)[1:]])
    rx = receding(f, receding_horizon, k + size, p, a, b)[first[:, None] + np.arange(size)]
    plans = window_plans(f, committed_horizon, k + size, p, a, b)
    cx = np.zeros((k, size))
    for t in range(size):
        for s in range(t + 1):
            cx[:, t] += plans[first + s, t - s] if t - s < min(commitment, committed_horizon) else 0.0
    standard = [plan_costs_rows(x, own, p, a, b) for x in (rx, cx / commitment)]
    return np.stack([late_costs(offline), late_costs(gradient), *standard], axis=1)
