"""Horizon policies that plan over a short forecast window: receding and committed.

A window plan from slot ``s`` with horizon ``W`` is the cheapest plan over forecasts
``f_s .. f_{s+W-1}`` starting from state 0 (pointwise least among optimal plans). The receding policy
keeps each window's first decision; the committed policy averages, for each slot, the decisions of the
``v`` windows that cover it, dividing by ``v`` even for the first slots. Plans are costed against
actual demand unless stated otherwise.

Two equal implementations exist: Spark SQL higher-order functions (``*_sql``), and NumPy inside an
Arrow pandas UDF (``horizon_plan``), which the jobs use because it is about a hundred times faster per
group (the SQL lambdas are interpreted, the NumPy passes are vectorised over all windows of a group).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from meterflow.plans import levels as lv
from meterflow.plans import sql
from meterflow.plans.demand import SLOTS
from meterflow.plans.prices import DEFAULT_PRICES, PRICE_SCALE, Prices


def scaled(prices: Prices, a_col: str | None = None, b_col: str | None = None):
    """Scaled price snippets for the plan search; ``a_col``/``b_col`` name per-row price columns."""
    p = repr(round(prices.p * PRICE_SCALE, 9)) + "D"
    a = f"({a_col} * {PRICE_SCALE!r}D)" if a_col else repr(round(prices.a * PRICE_SCALE, 9)) + "D"
    b = f"({b_col} * {PRICE_SCALE!r}D)" if b_col else repr(round(prices.b * PRICE_SCALE, 9)) + "D"
    return p, a, b


def receding_plan_sql(forecast: str, horizon: int | str, n: int = SLOTS, prices: Prices = DEFAULT_PRICES,
                      a_col: str | None = None, b_col: str | None = None) -> str:
    """Array of ``n`` receding decisions: for each slot the first decision of its window plan."""
    p, a, b = scaled(prices, a_col, b_col)
    window = f"slice({forecast}, rs, {horizon})"
    return f"transform(sequence(1, {n}), rs -> {sql.first_decision(window, p, a, b)})"


def window_plans_sql(forecast: str, horizon: int | str, n: int = SLOTS, prices: Prices = DEFAULT_PRICES,
                     a_col: str | None = None, b_col: str | None = None) -> str:
    """For each start slot 1..n the whole window plan (an array of ``horizon`` values)."""
    p, a, b = scaled(prices, a_col, b_col)
    plan = sql.window_plan(f"slice({forecast}, ws, {horizon})", p, a, b)
    return f"transform(sequence(1, {n}), ws -> {plan})"


def with_window_plans(groups: DataFrame, forecast: str, horizon: int, n: int = SLOTS,
                      prices: Prices = DEFAULT_PRICES, a_col: str | None = None, b_col: str | None = None,
                      out: str = "window_plans") -> DataFrame:
    """Add ``out``: for each start slot 1..n the whole window plan (an array of ``horizon`` values).

    Only reference ``out`` outside lambdas afterwards (or bind it with :func:`sql.let`): Spark inlines a
    column referenced once, and inside a lambda that means once per lambda call.
    """
    return groups.withColumn(out, F.expr(window_plans_sql(forecast, horizon, n, prices, a_col, b_col)))


def committed_from_window_plans(plans: str, commitment: int | str, n: int = SLOTS) -> str:
    """Array of ``n`` committed decisions from window plans: slot ``t`` averages the decisions for
    ``t`` of the windows starting at ``max(1, t-v+1) .. t``, always divided by ``v``."""
    v = commitment
    return (
        f"transform(sequence(1, {n}), ct -> aggregate(sequence(greatest(1, ct - {v} + 1), ct), 0D, "
        f"(cacc, cs) -> cacc + element_at(element_at({plans}, cs), ct - cs + 1)) / {v})"
    )


_ARRAY = ArrayType(DoubleType())


def horizon_plan_udf(n: int = SLOTS, p: float = DEFAULT_PRICES.p):
    """Arrow-batched UDF ``(forecast, horizon, commitment, a, b) -> plan`` of ``n`` slots.

    ``commitment = 1`` is the receding plan. Each row holds one group's forecast array, so the work per
    row is bounded (windows x horizon x levels) and spread over all tasks; NumPy does the level method
    for all windows of a row at once.
    """

    @pandas_udf(_ARRAY)
    def plan(forecast: pd.Series, horizon: pd.Series, commitment: pd.Series, a: pd.Series,
             b: pd.Series) -> pd.Series:
        out = []
        for f, w, v, aa, bb in zip(forecast, horizon, commitment, a, b):
            plans = lv.window_plans(f, int(w), n, p, float(aa), float(bb))
            out.append(lv.committed_from(plans, int(v), n))  # as lists, a batch of plans would take four times the memory
        return pd.Series(out)

    return plan


def horizon_plan(forecast: str, horizon, commitment, a=None, b=None, n: int = SLOTS,
                 prices: Prices = DEFAULT_PRICES) -> F.Column:
    """Column of the committed plan (receding when ``commitment`` is 1); arguments are names or values."""

    def arg(v, default):
        if v is None:
            return F.lit(default)
        return F.col(v) if isinstance(v, str) else F.lit(v)

    return horizon_plan_udf(n, prices.p)(
        F.col(forecast), arg(horizon, 0), arg(commitment, 1), arg(a, prices.a), arg(b, prices.b))


def with_receding_plan(groups: DataFrame, horizon: int = 3, forecast: str = "forecast", demand: str = "demand",
                       prices: Prices = DEFAULT_PRICES, out: str = "receding") -> DataFrame:
    """Add ``<out>_x`` and ``<out>_cost`` (against ``demand``)."""
    df = groups.withColumn(f"{out}_x", horizon_plan(forecast, horizon, 1, prices=prices))
    return df.withColumn(f"{out}_cost", F.expr(sql.plan_cost(f"{out}_x", demand, prices.p, prices.a, prices.b)))


def with_committed_plan(groups: DataFrame, horizon: int = 10, commitment: int = 9, forecast: str = "forecast",
                        demand: str = "demand", prices: Prices = DEFAULT_PRICES,
                        out: str = "committed") -> DataFrame:
    """Add ``<out>_x`` and ``<out>_cost`` (against ``demand``)."""
    df = groups.withColumn(f"{out}_x", horizon_plan(forecast, horizon, commitment, prices=prices))
    return df.withColumn(f"{out}_cost", F.expr(sql.plan_cost(f"{out}_x", demand, prices.p, prices.a, prices.b)))
