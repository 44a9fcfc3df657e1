"""Horizon policies on the fleet's own forecasts of the coming slots, instead of delivered ones.

A slot's demand is forecast from the slots just before it and from the same time on earlier days. At every slot a
policy sees forecasts for the next slots of its window: the first from metered demand, the later ones also from the
forecasts before them. A planning period is forecast by a model that learned from earlier periods only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from meterflow.models import linear as lin
from meterflow.plans import levels as lv
from meterflow.plans.demand import PERIOD_DAYS, SLOTS
from meterflow.plans.prices import DEFAULT_PRICES, Prices

#: Slots back that a forecast is made from; the furthest lie in the period before.
LAGS = [1, 2, 3, 4, 6, 8, 47, 48, 49, 96, 144, 192, 240, 288, 336]
PENALTY = 1.0


def with_history(arrays: DataFrame) -> DataFrame:
    """Add ``number``, the period's place in time, and ``history``, the home's demand in the period before (0 if it has none)."""
    by_time = Window.partitionBy("home_id").orderBy("period_start")
    follows = F.timestamp_diff("DAY", F.lag("period_start").over(by_time), "period_start") == PERIOD_DAYS
    number = F.floor(F.timestamp_diff("DAY", F.expr("TIMESTAMP_NTZ'2023-10-02'"), "period_start") / PERIOD_DAYS).cast("int")
    return arrays.withColumn("number", number).withColumn("history", F.when(follows, F.lag("demand").over(by_time)).otherwise(F.array_repeat(F.lit(0.0), SLOTS)))


def fit_by_period(arrays: DataFrame) -> dict[int, lin.LinearFit]:
    """For every period but the first with demand, a ridge model of the observed slots of all earlier periods."""
    series = F.concat("history", "demand")
    slot = F.posexplode("observed").alias("slot", "seen")
    rows = arrays.select("number", series.alias("series"), slot).where("seen")
    lagged = F.array(*[F.element_at("series", F.col("slot") + 1 + SLOTS - lag) for lag in LAGS])
    rows = rows.select(F.lit("train").alias("split"), F.col("number").alias("test_fold"), lagged.alias("x"), F.element_at("series", F.col("slot") + 1 + SLOTS).alias("label_kw"))
    grams = lin.gram_by_block(rows)
    fits, known = {}, 0
    for number in sorted(grams):
        if number != min(grams):
            fits[number] = lin.fit_ridge(known, PENALTY)
        known = known + grams[number]
    return fits


def window_forecasts(series: np.ndarray, fit: lin.LinearFit, horizon: int) -> np.ndarray:
    """(SLOTS x horizon) forecasts: row t holds those for slots t, t + 1, ... made from demand before slot t. Negative ones become 0."""
    made = np.zeros((SLOTS, horizon))
    start = SLOTS + np.arange(SLOTS)
    for ahead in range(horizon):
        known = [made[:, ahead - lag] if lag <= ahead else series[start + ahead - lag] for lag in LAGS]
        made[:, ahead] = np.maximum(fit.intercept + np.column_stack(known) @ fit.weights, 0.0)
    return made


def own_forecast_plans(arrays: DataFrame, receding_horizon: int = 3, committed_horizon: int = 10, commitment: int = 9,
                       prices: Prices = DEFAULT_PRICES) -> DataFrame:
    """Rows (home_id, period_start, policy, slot, demand_kw, forecast_kw, x_kw, cost) of both horizon policies.

    ``forecast_kw`` is the forecast for the slot itself, ``cost`` that of the whole period's plan against demand. The first
    period with demand has nothing to learn from and gives no rows.
    """
    arrays = with_history(arrays).checkpoint()
    fits = fit_by_period(arrays)

    @pandas_udf("array<struct<policy:string,cost:double,x:array<double>,forecast:array<double>>>")
    def plan(number: pd.Series, history: pd.Series, demand: pd.Series) -> pd.Series:
        out = []
        for period, before, now in zip(number, history, demand):
            made = window_forecasts(np.concatenate([before, now]), fits[period], max(receding_horizon, committed_horizon))
            found = []
            for policy, horizon, commit in (("receding", receding_horizon, 1), ("committed", committed_horizon, commitment)):
                window = made[:, :horizon]
                # The last windows reach into the next period, like those of delivered forecasts.
                x = lv.committed_from(lv.plans_of_windows(window, np.ones(window.shape, bool), prices.p, prices.a, prices.b), commit, SLOTS)
                found.append({"policy": policy, "cost": lv.plan_cost(x, now, prices.p, prices.a, prices.b), "x": x.tolist(), "forecast": made[:, 0].tolist()})
            out.append(found)
        return pd.Series(out)

    known = arrays.where(F.col("number").isin(list(fits))) if fits else arrays.where("false")
    plans = known.select("home_id", "period_start", "demand", F.explode(plan("number", "history", "demand")).alias("p"))
    slots = F.posexplode(F.arrays_zip("demand", F.col("p.forecast"), F.col("p.x"))).alias("place", "s")
    return plans.select("home_id", "period_start", "p.policy", "p.cost", slots).select(
        "home_id", "period_start", "policy", (F.col("place") + 1).cast("int").alias("slot"), F.col("s.demand").alias("demand_kw"),
        F.col("s.forecast").alias("forecast_kw"), F.col("s.x").alias("x_kw"), "cost")
