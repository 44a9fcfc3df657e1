"""Plans on a small demand series with hand-worked answers."""

import pytest
from pyspark.sql import functions as F

from meterflow.plans import sql
from meterflow.plans.offline import with_dynamic_plan, with_static_plan

DEMAND = [1.0, 3.0, 2.0, 0.0, 4.0, 4.0, 1.0, 2.0]
FORECAST = DEMAND + [2.0, 2.0, 2.0]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame([("h", DEMAND, FORECAST)], "home_id string, demand array<double>, forecast array<double>")


def _one(df, *cols):
    return df.select(*cols).collect()[0]


def test_static(series):
    r = _one(with_static_plan(series), "capacity_kw", "static_cost")
    assert r.capacity_kw == 4.0
    assert r.static_cost == pytest.approx(14.4)


def test_dynamic(series):
    r = _one(with_dynamic_plan(series), "dynamic_x", "dynamic_cost")
    assert r.dynamic_x == [1, 3, 3, 3, 4, 4, 4, 4]
    assert r.dynamic_cost == pytest.approx(13.2)


def test_dynamic_misaligned(series):
    r = _one(with_dynamic_plan(series, aligned=False), "dynamic_x", "dynamic_cost")
    assert r.dynamic_x == [0, 1, 3, 3, 3, 4, 4, 4]
    assert r.dynamic_cost == pytest.approx(12.4)


@pytest.mark.parametrize("w,plan,cost", [
    (1, [0] * 8, 34.0),
    (2, [1, 2, 0, 0, 4, 1, 1, 2], 38.2),
    (3, [1, 2, 2, 0, 4, 2, 1, 2], 32.8),
])
def test_receding(spark, series, w, plan, cost, monkeypatch):
    from meterflow.plans import horizon
    monkeypatch.setattr(horizon, "SLOTS", 8)
    df = series.withColumn("rx", F.expr(horizon.receding_plan_sql("forecast", w, n=8)))
    df = df.withColumn("rc", F.expr(sql.plan_cost("rx", "demand")))
    r = _one(df, "rx", "rc")
    assert r.rx == plan
    assert r.rc == pytest.approx(cost)


def test_committed(series):
    from meterflow.plans import horizon
    df = horizon.with_window_plans(series, "forecast", 3, n=8, out="wp")
    df = df.withColumn("cx", F.expr(horizon.committed_from_window_plans("wp", 2, n=8)))
    df = df.withColumn("cc", F.expr(sql.plan_cost("cx", "demand")))
    r = _one(df, "cx", "cc")
    assert r.cx == pytest.approx([0.5, 2, 2, 1, 4, 3, 1.5, 2])
    assert r.cc == pytest.approx(26.2)
