"""Resampling of meter series onto regular hourly, daily and weekly grids.

Every per-home grid is generated from that home's first and last bucket (``sequence`` + ``explode``),
so its size is bounded by the home's time span, not by how many readings it delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import floor_time, week_ending_sunday
from meterflow.sources.meters import valid_loads

HOURLY_COLUMNS = [
    "home_id", "ts", "load_kw", "temperature", "humidity", "pressure_log", "wind_speed", "wind_bearing", "cloud_cover",
    "precip_intensity", "precip_probability", "dew_point", "apparent_temperature", "visibility",
]
HOURLY_MEASURES = HOURLY_COLUMNS[2:]


def hourly_spine(first_last: DataFrame, start: str = "first", end: str = "last") -> DataFrame:
    """One row per home and hour from ``start`` to ``end`` (both hour starts, inclusive)."""
    return first_last.select(
        "home_id", F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 1 HOUR"))).alias("ts")
    )


def hourly_load(clean: DataFrame) -> DataFrame:
    """Mean of the valid loads per home and hour ``[h, h+1h)``; hours without a valid load are absent."""
    hours = valid_loads(clean).select("home_id", floor_time("ts", 3600).alias("ts"), "load_kw")
    return hours.groupBy("home_id", "ts").agg(F.avg("load_kw").alias("load_kw"))


def hourly_feature_base(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Dense hourly load and weather per home, from its first to its last hour with a valid load.

    Missing hours keep NULL load; weather is left-joined on (home, hour).
    """
    load = hourly_load(clean)
    bounds = load.groupBy("home_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    spine = hourly_spine(bounds)
    return (
        spine.join(load, ["home_id", "ts"], "left")
        .join(weather, ["home_id", "ts"], "left")
        .select(*HOURLY_COLUMNS)
    )


def daily_feature_base(hourly: DataFrame) -> DataFrame:
    """Daily mean of the hourly means per home and local day; NULL when a column has no value that day."""
    return hourly.groupBy("home_id", F.to_date("ts").alias("day")).agg(
        *[F.avg(c).alias(c) for c in HOURLY_MEASURES]
    )


def weekly_summary(hourly: DataFrame) -> DataFrame:
    """Weekly load sum and mean visibility per home; weeks run Monday to Sunday, labelled by the Sunday.

    Every week from the home's first to its last is present; an empty week sums to 0.
    """
    weeks = hourly.withColumn("week_ending", week_ending_sunday(F.to_date("ts")))
    sums = weeks.groupBy("home_id", "week_ending").agg(
        F.sum("load_kw").alias("_s"), F.avg("visibility").alias("visibility_mean")
    )
    bounds = sums.groupBy("home_id").agg(F.min("week_ending").alias("_a"), F.max("week_ending").alias("_b"))
    spine = bounds.select("home_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("week_ending"))
    return spine.join(sums, ["home_id", "week_ending"], "left").select(
        "home_id", "week_ending", F.coalesce("_s", F.lit(0.0)).alias("load_sum_kwh"), "visibility_mean"
    )


def harmonize_cadence(clean: DataFrame, homes: DataFrame) -> DataFrame:
    """Hourly load of homes whose meter switched from half-hourly to per-minute readings.

    Readings up to the switch ``C`` are the half-hourly part; later ones are averaged into 30-minute
    buckets, and the bucket holding the earliest per-minute reading is dropped because it overlaps the
    last half-hourly reading. Half-hourly values and bucket means are then averaged per hour.
    """
    switched = homes.where(F.col("cadence_change_at").isNotNull()).select("home_id", "cadence_change_at")
    rows = clean.join(switched, "home_id")
    before = rows.where(F.col("ts") <= F.col("cadence_change_at"))
    after = rows.where(F.col("ts") > F.col("cadence_change_at")).withColumn("bucket", floor_time("ts", 1800))
    first_bucket = after.groupBy("home_id").agg(F.min("bucket").alias("_first"))
    buckets = (
        valid_loads(after)
        .groupBy("home_id", "bucket")
        .agg(F.avg("load_kw").alias("load_kw"))
        .join(first_bucket, "home_id")
        .where(F.col("bucket") != F.col("_first"))
        .select("home_id", F.col("bucket").alias("ts"), "load_kw")
    )
    halves = valid_loads(before).select("home_id", "ts", "load_kw")
    values = halves.unionByName(buckets)
    return values.groupBy("home_id", floor_time("ts", 3600).alias("ts")).agg(F.avg("load_kw").alias("load_kw"))
