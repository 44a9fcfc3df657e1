"""Merging later deliveries into the cleaned table gives the tables of all rows at once."""

from pyspark.sql import functions as F

from meterflow.jobs import features


def test_one_days_features_equal_those_of_the_whole_history(spark, medium_dir):
    rows = features.lag_features(spark, medium_dir).withColumn("day", F.to_date("ts")).cache()
    day = rows.groupBy("day").count().orderBy(F.desc("count"), "day").first()["day"]
    found, expected = features.day_features(spark, medium_dir, day), rows.where(F.col("day") == day).drop("day")
    assert found.count() > 0
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in found._jdf.queryExecution().toString()
