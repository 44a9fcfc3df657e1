"""Spark SQL higher-order-function builders for plan costs and plan searches.

Every builder returns a SQL expression string over array columns, evaluated per row. Arguments are SQL
snippets: column names, literals or other expressions.

The level method
----------------
The cost splits into one on/off problem per demand level ``L`` (only distinct positive demand values
matter). Going backwards from ``g = 0``::

    g_t = p - a*[y_t >= L] + clamp(g_{t+1}, -b, b)

is the cost difference between being on and off at ``t`` for everything from ``t`` on. Going
forwards from "off", level ``L`` switches on at ``t`` when ``g_t < -b`` and stays on while ``g_t < b``.
The plan is the highest level that is on, or 0. Strict tests pick the pointwise least optimal plan.
"""

from __future__ import annotations


def _f(v) -> str:
    return repr(float(v)) + "D" if isinstance(v, (int, float)) else str(v)


def plan_cost(x: str, y: str, p="0.2D", a="2.0D", b="2.0D") -> str:
    """Cost of plan array ``x`` against demand array ``y`` from state ``x_0 = 0``."""
    p, a, b = _f(p), _f(a), _f(b)
    return (
        f"aggregate(zip_with({x}, {y}, (zu, zv) -> named_struct('x', zu, 'y', zv)), "
        f"named_struct('prev', 0D, 'acc', 0D), "
        f"(cs, ce) -> named_struct('prev', ce.x, 'acc', cs.acc + ({p} * ce.x + {a} * greatest(0D, ce.y - ce.x) "
        f"+ {b} * abs(ce.x - cs.prev))), cs -> cs.acc)"
    )


def plan_cost_switch_in_shortfall(x: str, y: str, p="0.2D", a="2.0D", b="2.0D") -> str:
    """The variant cost that puts the switching term inside the shortfall:
    ``sum p*x_t + a*max(0, y_t - x_t + b*|x_t - x_{t-1}|)``."""
    p, a, b = _f(p), _f(a), _f(b)
    return (
        f"aggregate(zip_with({x}, {y}, (zu, zv) -> named_struct('x', zu, 'y', zv)), "
        f"named_struct('prev', 0D, 'acc', 0D), "
        f"(cs, ce) -> named_struct('prev', ce.x, 'acc', cs.acc + ({p} * ce.x "
        f"+ {a} * greatest(0D, ce.y - ce.x + {b} * abs(ce.x - cs.prev)))), cs -> cs.acc)"
    )


def constant_plan_cost(c: str, y: str, p="0.2D", a="2.0D", b="2.0D") -> str:
    """Cost of holding ``c`` in every slot of ``y`` (one switch, from 0 to ``c``)."""
    p, a, b = _f(p), _f(a), _f(b)
    return (
        f"(aggregate({y}, 0D, (kacc, kv) -> kacc + ({p} * {c} + {a} * greatest(0D, kv - {c}))) "
        f"+ {b} * abs({c}))"
    )


def _levels(w: str) -> str:
    return f"array_distinct(filter({w}, lv -> lv > 0D))"


def _backward(w: str, level: str, p: str, a: str, b: str) -> str:
    """Array of ``g_t`` for one level, in forward order."""
    step = f"({p} - {a} * IF(by >= {level}, 1D, 0D) + least(greatest(bs.g, -{b}), {b}))"
    return (
        f"aggregate(reverse({w}), named_struct('g', 0D, 'gs', CAST(array() AS array<double>)), "
        f"(bs, by) -> named_struct('g', {step}, 'gs', concat(array({step}), bs.gs)), bs -> bs.gs)"
    )


def _forward(gs: str, b: str) -> str:
    """On/off array of one level from its ``g`` array, starting off."""
    on = f"IF(fs.on, fg < {b}, fg < -{b})"
    return (
        f"aggregate({gs}, named_struct('on', false, 'ons', CAST(array() AS array<boolean>)), "
        f"(fs, fg) -> named_struct('on', {on}, 'ons', concat(fs.ons, array({on}))), fs -> fs.ons)"
    )


def first_decision(w: str, p="2.0D", a="20.0D", b="20.0D") -> str:
    """First decision of the cheapest plan over window ``w`` from state 0 (pointwise least)."""
    p, a, b = _f(p), _f(a), _f(b)
    g1 = (
        f"aggregate(reverse({w}), 0D, (g1, y1) -> {p} - {a} * IF(y1 >= lvl, 1D, 0D) "
        f"+ least(greatest(g1, -{b}), {b}))"
    )
    return f"coalesce(array_max(filter({_levels(w)}, lvl -> {g1} < -{b})), 0D)"


def level_onsets(w: str, levels: str, p="2.0D", a="20.0D", b="20.0D") -> str:
    """For each level of ``levels``, the on/off array of its one-level problem over ``w``."""
    p, a, b = _f(p), _f(a), _f(b)
    return f"transform({levels}, lvl -> {_forward(_backward(w, 'lvl', p, a, b), b)})"


def plan_from_onsets(levels: str, onsets: str, n: str) -> str:
    """Plan of length ``n``: per slot the highest level that is on, else 0."""
    return (
        f"transform(sequence(0, {n} - 1), pk -> coalesce(array_max(zip_with({levels}, {onsets}, "
        f"(pl, po) -> IF(element_at(po, pk + 1), pl, NULL))), 0D))"
    )


def let(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` inside ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def window_plan(w: str, p="2.0D", a="20.0D", b="20.0D", tag: str = "w") -> str:
    """Whole cheapest plan over window ``w`` from state 0, pointwise least.

    Levels and their on/off arrays are bound once per window, so the work is slots x levels.
    ``tag`` keeps lambda names apart when plans are nested.
    """
    lv, on = f"{tag}lv", f"{tag}on"
    return let(_levels(w), lv, let(level_onsets(w, lv, p, a, b), on, plan_from_onsets(lv, on, f"size({w})")))


def gradient_plan(y: str, step: str, p="0.2D", a="2.0D", b="2.0D") -> str:
    """Online gradient plan over demand ``y``: ``x_1 = 0``, ``x_{t+1} = x_t - step*g_t`` with
    ``g_t = p - a*[y_t > x_t] + (b if x_t > x_{t-1} else -b)``, ``x_0 = 0``; never clipped."""
    p, a, b, step = _f(p), _f(a), _f(b), _f(step)
    g = f"(({p} - {a} * IF(gv > gs.x, 1D, 0D)) + IF(gs.x > gs.prev, {b}, -{b}))"
    return (
        f"aggregate({y}, named_struct('x', 0D, 'prev', 0D, 'xs', CAST(array() AS array<double>)), "
        f"(gs, gv) -> named_struct('x', gs.x - {step} * {g}, 'prev', gs.x, 'xs', concat(gs.xs, array(gs.x))), "
        f"gs -> gs.xs)"
    )
