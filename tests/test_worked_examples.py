"""Feature, split, score and plan operators on small series with hand-worked answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.jobs.features import persistence_errors
from meterflow.operators.features import lag_features
from meterflow.operators.metrics import confusion_and_errors, on_off_scores
from meterflow.operators.splits import chrono_split, expanding_folds, shuffled_folds
from meterflow.operators.timeseries import HOURLY_COLUMNS, harmonize_cadence, weekly_summary
from meterflow.plans import levels as lv

START = dt.datetime(2023, 10, 2)  # a Monday


def hours(spark, loads, start=START):
    """An hourly table of one home with the given loads; every other measure is the hour's number."""
    rows = [("h", start + dt.timedelta(hours=k), load, *[float(k)] * (len(HOURLY_COLUMNS) - 3)) for k, load in enumerate(loads)]
    kinds = ["string", "timestamp_ntz", *["double"] * (len(HOURLY_COLUMNS) - 2)]
    return spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(HOURLY_COLUMNS, kinds)))


def test_persistence_predicts_the_load_of_two_hours_before(spark):
    found = persistence_errors(hours(spark, [float(k) for k in range(1, 11)])).collect()
    assert [tuple(r) for r in found] == [("h", 2, 2.0)]
    assert persistence_errors(hours(spark, [1.0, 2.0])).count() == 0


def test_lags_never_reach_over_a_missing_hour(spark):
    rows = lag_features(hours(spark, [float(k) for k in range(10)] + [None] + [float(k) for k in range(11, 21)])).orderBy("ts").collect()
    assert [r["label_kw"] for r in rows] == [8.0, 9.0, 19.0, 20.0]
    assert rows[0]["load_lags"] == [7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0, 0.0] == rows[0]["dew_point_lags"]


def test_weeks_end_on_sunday_and_empty_ones_stay(spark):
    loads = [1.0] * 24 * 7 + [None] * 24 * 7 + [2.0]
    found = [tuple(r)[1:3] for r in weekly_summary(hours(spark, loads)).orderBy("week_ending").collect()]
    assert found == [(dt.date(2023, 10, 8), 168.0), (dt.date(2023, 10, 15), 0.0), (dt.date(2023, 10, 22), 2.0)]


def test_splits_and_folds_of_25_rows(spark):
    rows = spark.range(25).select(F.lit("h").alias("home_id"), F.col("id").alias("ts"))
    assert [r["ts"] for r in chrono_split(rows).where("split = 'test'").orderBy("ts").collect()] == [20, 21, 22, 23, 24]
    folds = {r["ts"]: r["test_fold"] for r in expanding_folds(rows).collect()}
    assert [folds[k] for k in range(25)] == [None] * 5 + [k // 2 for k in range(20)]
    shuffled = {r["ts"]: r["fold"] for r in shuffled_folds(rows).collect()}
    assert sorted(np.bincount(list(shuffled.values()))) == [2] * 5 + [3] * 5
    assert shuffled == {r["ts"]: r["fold"] for r in shuffled_folds(rows.repartition(3)).collect()}


def test_scores_of_an_estimate(spark):
    rows = [(1, e, t, 10.0) for e, t in zip([0.0, 20.0, 5.0, 30.0, None], [0.0, 25.0, 15.0, 0.0, 12.0])]
    scores = on_off_scores(confusion_and_errors(spark.createDataFrame(rows, "k int, estimate_w double, truth_w double, threshold double"), ["k"])).first()
    assert (scores["tp"], scores["tn"], scores["fp"], scores["fn"], scores["rows"]) == (1, 1, 1, 2, 5)
    assert scores["mae_w"] == pytest.approx(11.4) and scores["rmse_w"] == pytest.approx(233.8**0.5)
    assert [scores[c] for c in ("recall", "precision", "accuracy", "f1")] == pytest.approx([1 / 3, 1 / 2, 0.4, 0.4])
    assert scores["energy_error"] == pytest.approx(3 / 55)


def test_plans_computed_over_all_windows_at_once():
    demand = np.array([1.0, 3.0, 2.0, 0.0, 4.0, 4.0, 1.0, 2.0])
    forecast = np.append(demand, [2.0, 2.0, 2.0])
    receding = lv.receding(forecast, 3, 8, 0.2, 2.0, 2.0)
    assert receding.tolist() == [1, 2, 2, 0, 4, 2, 1, 2] and lv.plan_cost(receding, demand, 0.2, 2.0, 2.0) == pytest.approx(32.8)
    committed = lv.committed(forecast, 3, 2, 8, 0.2, 2.0, 2.0)
    assert committed.tolist() == [0.5, 2, 2, 1, 4, 3, 1.5, 2] and lv.plan_cost(committed, demand, 0.2, 2.0, 2.0) == pytest.approx(26.2)
    assert lv.plan_cost(lv.dynamic_plan(demand, 0.2, 2.0, 2.0), demand, 0.2, 2.0, 2.0) == pytest.approx(13.2)


def test_the_reading_that_overlaps_a_change_of_cadence_is_dropped(spark):
    """Half-hourly until midnight, then one reading a minute from 00:29 on."""
    change = START + dt.timedelta(days=1)
    rows = [("h", change, 2.0), ("h", change + dt.timedelta(minutes=29), 9.0), *[("h", change + dt.timedelta(minutes=m), 4.0) for m in range(30, 60)]]
    readings = spark.createDataFrame(rows, "home_id string, ts timestamp_ntz, load_kw double")
    homes = spark.createDataFrame([("h", change), ("other", None)], "home_id string, cadence_change_at timestamp_ntz")
    assert [tuple(r) for r in harmonize_cadence(readings, homes).collect()] == [("h", change, 3.0)]


def test_shifted_window_costs_follow_their_formulas():
    f = np.random.default_rng(4).uniform(0, 3, 30).round(1)
    p, a, b = 0.2, 2.0, 2.0
    found = lv.shifted_window_costs(f, 4, 0.017, 3, 10, 9, p, a, b)
    assert found.shape == (21, 4)
    late = lambda x, i: sum(p * x[k] + a * max(0, f[i + k] - x[k] + b * abs(x[k] - x[k - 1])) for k in range(1, 5))
    gradient = [0.0, *lv.gradient_rows(f[None, 1:5], 0.017, p, a, b)[0]]
    for i in range(1, 22):
        offline = [0.0, 0.0, *lv.dynamic_plan(f[i : i + 3], p, a, b)]
        receding = [lv.dynamic_plan(f[i + s : i + s + 3], p, a, b)[0] for s in range(4)]
        expected = [late(offline, i), late(gradient, i), lv.plan_cost(receding, f[i : i + 4], p, a, b)]
        assert found[i - 1][:3] == pytest.approx(expected)
