"""Policy selection on short sliding windows: per-window costs, votes, running weights, comparison.

Each window ``j`` covers slots ``j .. j+3`` and is treated as its own four-slot period from state 0.
Every policy is scored on exactly the window's slots against actual demand.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from meterflow.plans import levels as lv
from meterflow.plans.online import DEFAULT_STEP
from meterflow.plans.prices import DEFAULT_PRICES, Prices

POLICIES = ["gradient", "receding", "committed"]
GROUP = ["home_id", "model", "period_start"]
TIE = 1e-12


_COSTS = ArrayType(ArrayType(DoubleType()))


def window_costs(groups: DataFrame, size: int = 4, step: float = DEFAULT_STEP, receding_horizon: int = 3,
                 committed_horizon: int = 10, commitment: int = 9, prices: Prices = DEFAULT_PRICES, shifted: bool = False) -> DataFrame:
    """One row per group and window: offline, gradient, receding and committed window costs.

    With ``shifted`` costs follow the first published comparison, see ``levels.shifted_window_costs``.

    ``groups`` has one row per (home, model, period) with ``demand`` (672) and ``forecast`` (681). An
    Arrow pandas UDF computes all windows of a group at once (receding decisions and committed window
    plans once per group, sliced per window); rows are then exploded in Spark.
    """
    p, a, b = prices.p, prices.a, prices.b

    @pandas_udf(_COSTS)
    def costs(demand: pd.Series, forecast: pd.Series) -> pd.Series:
        options = (size, step, receding_horizon, committed_horizon, commitment, p, a, b)
        return pd.Series([
            (lv.shifted_window_costs(f, *options) if shifted else lv.window_costs(y, f, *options)).tolist()
            for y, f in zip(demand, forecast)
        ])

    rows = groups.select(*GROUP, F.posexplode_outer(costs("demand", "forecast")).alias("_j", "_c"))
    return rows.select(
        *GROUP, (F.col("_j") + 1).cast("int").alias("window_start"),
        *[F.col("_c")[i].alias(name) for i, name in
          enumerate(["offline_cost", "gradient_cost", "receding_cost", "committed_cost"])],
    )


def _le(x: str, y: str) -> str:
    """``x`` is at most ``y``, counting values within a relative ``TIE`` as equal."""
    return f"({x} <= {y} OR abs({x} - {y}) <= {TIE!r} * greatest(abs({x}), abs({y})))"


def with_gaps(costs: DataFrame) -> DataFrame:
    """Add each policy's gap to the offline cost, the closest and the furthest policy per window."""
    df = costs
    for pol in POLICIES:
        df = df.withColumn(f"{pol}_gap", F.abs(F.col(f"{pol}_cost") - F.col("offline_cost")))
    gg, gr, gc = "gradient_gap", "receding_gap", "committed_gap"
    closest = (
        f"CASE WHEN {_le(gg, gr)} AND {_le(gg, gc)} THEN 'gradient' "
        f"WHEN {_le(gr, gc)} THEN 'receding' ELSE 'committed' END"
    )
    furthest = (
        f"CASE WHEN {_le(gr, gc)} AND {_le(gg, gc)} THEN 'committed' "
        f"WHEN {_le(gg, gr)} THEN 'receding' ELSE 'gradient' END"
    )
    return df.withColumn("closest", F.expr(closest)).withColumn("furthest", F.expr(furthest))


def vote_selection(costs: DataFrame) -> DataFrame:
    """Wins per policy and the overall winner (most wins; ties to gradient, receding, committed)."""
    gaps = with_gaps(costs)
    counts = gaps.groupBy(*GROUP).agg(
        *[F.count_if(F.col("closest") == pol).cast("int").alias(f"{pol}_wins") for pol in POLICIES]
    )
    gw, rw, cw = "gradient_wins", "receding_wins", "committed_wins"
    winner = (
        f"CASE WHEN {gw} >= {rw} AND {gw} >= {cw} THEN 'gradient' "
        f"WHEN {rw} >= {cw} THEN 'receding' ELSE 'committed' END"
    )
    return counts.withColumn("winner", F.expr(winner))


def weight_selection(costs: DataFrame, delta: float = 0.0005) -> DataFrame:
    """Final weights after windows 2..n: the closest policy gains ``delta``, the furthest loses it.

    The running update is additive, so the final weight is ``1/3 + delta*(gains - losses)``.
    """
    gaps = with_gaps(costs).where(F.col("window_start") >= 2)
    aggs = []
    for pol in POLICIES:
        net = F.count_if(F.col("closest") == pol) - F.count_if(F.col("furthest") == pol)
        aggs.append((F.lit(1.0 / 3.0) + F.lit(delta) * net).alias(f"{pol}_weight"))
    return gaps.groupBy(*GROUP).agg(*aggs)


def selector_comparison(costs: DataFrame, votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Total window cost of the vote winner, the weighted mix of policy costs and the offline optimum."""
    joined = costs.join(votes.select(*GROUP, "winner"), GROUP).join(weights, GROUP)
    winner_cost = (
        F.when(F.col("winner") == "gradient", F.col("gradient_cost"))
        .when(F.col("winner") == "receding", F.col("receding_cost"))
        .otherwise(F.col("committed_cost"))
    )
    mix = sum(F.col(f"{pol}_weight") * F.col(f"{pol}_cost") for pol in POLICIES)
    totals = joined.groupBy(*GROUP).agg(
        F.sum(winner_cost).alias("vote"), F.sum(mix).alias("weighted"), F.sum("offline_cost").alias("offline")
    )
    long = totals.select(
        *GROUP, F.expr("stack(3, 'vote', vote, 'weighted', weighted, 'offline', offline) AS (selector, total_cost)")
    )
    rank = Window.partitionBy(*GROUP).orderBy("total_cost", "selector")
    return long.withColumn("rank_no", F.row_number().over(rank).cast("int"))
