"""Own slot forecasts: recursion, and no use of later readings, on made-up demand."""

import numpy as np
from pyspark.sql import functions as F

from meterflow.models.linear import LinearFit
from meterflow.plans.demand import SLOTS
from meterflow.plans.own_forecasts import LAGS, own_forecast_plans, window_forecasts
from meterflow.session import checkpoint_root


def test_later_forecasts_feed_on_earlier_ones():
    """A model that adds 1 to the slot before counts up from the last metered demand."""
    series = np.arange(2.0 * SLOTS) % 7
    found = window_forecasts(series, LinearFit(1.0, np.eye(len(LAGS))[0]), 4)
    assert np.array_equal(found, series[SLOTS - 1 : -1, None] + [1.0, 2.0, 3.0, 4.0])


def test_plans_of_a_period_use_no_later_demand(spark):
    checkpoint_root(spark)
    rng = np.random.default_rng(2)
    day = 1 + np.sin(np.arange(3 * SLOTS) * np.pi / 24) + rng.uniform(0, 0.1, 3 * SLOTS)

    def plans(demand):
        rows = [("a", f"2023-10-{2 + 14 * k:02d}", demand[k * SLOTS : (k + 1) * SLOTS].tolist(), [True] * SLOTS) for k in range(3) if 2 + 14 * k <= 31]
        arrays = spark.createDataFrame(rows, "home_id string, day string, demand array<double>, observed array<boolean>")
        found = own_forecast_plans(arrays.withColumn("period_start", F.col("day").cast("timestamp_ntz")))
        return found.toPandas().sort_values(["policy", "period_start", "slot"])

    changed = day.copy()
    changed[2 * SLOTS + 300 :] = 50.0
    one, two = plans(day), plans(changed)
    assert len(one) == 2 * 2 * SLOTS
    before = ((one["period_start"] < "2023-10-30") | (one["slot"] <= 300)).to_numpy()
    assert np.allclose(one["x_kw"][before], two["x_kw"][before]) and not np.allclose(one["x_kw"], two["x_kw"])
    assert np.abs(one["forecast_kw"] - one["demand_kw"]).mean() < 0.1
    assert one.groupby(["policy", "period_start"])["cost"].nunique().eq(1).all()
