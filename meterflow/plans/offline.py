"""Offline plans chosen in hindsight: the best constant and the best slot-by-slot reservation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from meterflow.plans import levels as lv
from meterflow.plans import sql
from meterflow.plans.prices import DEFAULT_PRICES, Prices


def static_capacity_k(n_slots: str, prices: Prices = DEFAULT_PRICES) -> str:
    """Rank of the cheapest constant plan among demands sorted high to low: floor((T*p + b)/a) + 1."""
    return f"(CAST(floor(({n_slots} * {prices.p!r}D + {prices.b!r}D) / {prices.a!r}D) AS INT) + 1)"


def with_static_plan(arrays: DataFrame, demand: str = "demand", prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Add ``capacity_kw`` (the k-th largest demand, 0 when k exceeds the slots, never below 0) and
    ``static_cost``, the cost of holding it in every slot."""
    k = static_capacity_k(f"size({demand})", prices)
    kth = f"IF({k} > size({demand}), 0D, element_at(sort_array({demand}, false), {k}))"
    cap = f"greatest({kth}, 0D)"
    return arrays.withColumn("capacity_kw", F.expr(cap)).withColumn(
        "static_cost", F.expr(sql.constant_plan_cost("capacity_kw", demand, prices.p, prices.a, prices.b))
    )


_PLAN = StructType([StructField("x", ArrayType(DoubleType())), StructField("cost", DoubleType())])


def _dynamic_udf(prices: Prices, aligned: bool):
    p, a, b = prices.p, prices.a, prices.b

    @pandas_udf(_PLAN)
    def plan(demand: pd.Series) -> pd.DataFrame:
        xs, costs = [], []
        for y in demand:
            y = np.asarray(y, dtype=float)
            if aligned:
                x = lv.dynamic_plan(y, p, a, b)
                cost = lv.plan_cost(x, y, p, a, b)
            else:
                # x_1 pinned at 0; x_t serves y_{t-1}; y_T is ignored.
                tail = lv.dynamic_plan(y[:-1], p, a, b)
                x = np.concatenate([[0.0], tail])
                cost = lv.plan_cost(tail, y[:-1], p, a, b)
            xs.append(x)
            costs.append(cost)
        return pd.DataFrame({"x": xs, "cost": costs})

    return plan


def with_dynamic_plan(arrays: DataFrame, demand: str = "demand", prices: Prices = DEFAULT_PRICES,
                      aligned: bool = True) -> DataFrame:
    """Add ``dynamic_x`` and ``dynamic_cost``: the cheapest slot-by-slot plan in hindsight.

    With ``aligned=False`` the plan reproduces the one-slot misalignment of the original study:
    ``x_1 = 0`` is pinned, ``x_t`` serves ``y_{t-1}`` and the last demand is ignored.
    """
    out = arrays.withColumn("_dyn", _dynamic_udf(prices, aligned)(F.col(demand)))
    return out.withColumn("dynamic_x", F.col("_dyn.x")).withColumn("dynamic_cost", F.col("_dyn.cost")).drop("_dyn")


def explode_plan(df: DataFrame, keys: list[str], plan: str, extra: list[str] | None = None) -> DataFrame:
    """One row per slot of plan array ``plan``: ``slot`` (1-based) and ``x_kw``."""
    extra = extra or []
    return df.select(*keys, *extra, F.posexplode_outer(plan).alias("_i", "x_kw")).select(
        *keys, (F.col("_i") + 1).cast("int").alias("slot"), "x_kw", *extra
    )
