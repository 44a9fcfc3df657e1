"""Results at the edges: constant columns, readings before the first period, and stores without estimates."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.jobs.disaggregation import disaggregate_and_store
from meterflow.operators.profile import correlation_matrix
from meterflow.plans.demand import with_period_slot
from meterflow.session import build_session, checkpoint_root


def test_constant_column_has_no_correlation(spark):
    rows = spark.range(200).repartition(5).select(F.lit(0.1).alias("same"), F.rand(1).alias("other"), F.col("id").cast("double").alias("rising"))
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(rows, ["same", "other", "rising"]).collect()}
    for pair, r in found.items():
        assert (r is None) == ("same" in pair and pair[0] != pair[1] or pair == ("same", "same")), (pair, r)


def test_readings_before_the_first_period_are_left_out(spark):
    times = [dt.datetime(2023, 10, 1, 23, 59), dt.datetime(2023, 10, 2), dt.datetime(2023, 10, 16, 0, 30)]
    rows = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    found = sorted(tuple(r) for r in with_period_slot(rows, "ts").collect())
    assert found == [(times[1], times[1], 1), (times[2], dt.datetime(2023, 10, 16), 2)]


def test_store_keeps_types_and_may_be_empty(spark, small_dir, medium_dir):
    for folder in (small_dir, medium_dir):
        stored = disaggregate_and_store(spark, folder)
        assert dict(stored.dtypes)["building"] == "bigint"
        stored.count()


def test_session_leaves_the_cluster_settings_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = build_session()
    assert session.conf.get("spark.sql.shuffle.partitions") == before
    assert checkpoint_root(session)
