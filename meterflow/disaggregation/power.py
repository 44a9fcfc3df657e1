"""Minute grids of sub-meter power, the mains signal, top meters and gap-free sections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import epoch_micros, floor_time, ntz_literal
from meterflow.sources.power import TARGET_APPLIANCE, TRAIN_TEST_SPLIT

DEFAULT_ON_THRESHOLD = 10.0


def minute_values(readings: DataFrame) -> DataFrame:
    """Per meter and minute: mean of the non-NULL readings in ``[minute, minute+60s)`` and their count.

    Minutes whose readings are all NULL keep a row with NULL ``power_w`` and 0 readings.
    """
    return readings.groupBy("building", "meter", floor_time("ts", 60).alias("minute")).agg(
        F.avg("power_w").alias("power_w"), F.count("power_w").cast("int").alias("readings")
    )


def resample_minutes(readings: DataFrame) -> DataFrame:
    """Every minute of each meter from its first to its last reading; empty minutes are NULL."""
    minutes = minute_values(readings)
    bounds = minutes.groupBy("building", "meter").agg(F.min("minute").alias("_a"), F.max("minute").alias("_b"))
    spine = bounds.select("building", "meter",
                          F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    return spine.join(minutes, ["building", "meter", "minute"], "left").select(
        "building", "meter", "minute", "power_w", F.coalesce("readings", F.lit(0)).alias("readings")
    )


def mains_minutes(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Whole-building power per minute: the sum of all mains legs, present only when every leg has a value."""
    legs = meters.where("is_mains").groupBy("building").agg(F.count(F.lit(1)).alias("_legs"))
    values = minute_values(readings.where("is_mains")).where(F.col("power_w").isNotNull())
    sums = values.groupBy("building", "minute").agg(F.sum("power_w").alias("mains_w"), F.count(F.lit(1)).alias("_n"))
    return sums.join(legs, "building").where(F.col("_n") == F.col("_legs")).select("building", "minute", "mains_w")


def before(df: DataFrame, col: str, split: dt.datetime = TRAIN_TEST_SPLIT) -> DataFrame:
    return df.where(F.col(col) < ntz_literal(split))


def from_(df: DataFrame, col: str, split: dt.datetime = TRAIN_TEST_SPLIT) -> DataFrame:
    return df.where(F.col(col) >= ntz_literal(split))


def top_meters(readings: DataFrame, k: int = 5, split: dt.datetime = TRAIN_TEST_SPLIT) -> DataFrame:
    """Per building the ``k`` non-mains meters with the most energy (Wh) in the training window."""
    train = before(readings, "ts", split).where(~F.col("is_mains"))
    minutes = minute_values(train).where(F.col("power_w").isNotNull())
    energy = minutes.groupBy("building", "meter").agg((F.sum("power_w") * 60.0 / 3600.0).alias("energy_wh"))
    names = train.select("building", "meter", "appliance").distinct()
    rank = Window.partitionBy("building").orderBy(F.desc("energy_wh"), "meter")
    ranked = energy.withColumn("rank_no", F.row_number().over(rank).cast("int")).where(F.col("rank_no") <= k)
    return ranked.join(names, ["building", "meter"]).select("building", "rank_no", "meter", "appliance", "energy_wh")


def group_power(readings: DataFrame, members: DataFrame) -> DataFrame:
    """Per building and minute, the summed power of a meter group where every member has a value."""
    size = members.groupBy("building").agg(F.count(F.lit(1)).alias("members"))
    values = minute_values(readings.join(members.select("building", "meter"), ["building", "meter"], "left_semi"))
    sums = values.where(F.col("power_w").isNotNull()).groupBy("building", "minute").agg(
        F.sum("power_w").alias("group_w"), F.count(F.lit(1)).alias("_n"))
    return sums.join(size, "building").where(F.col("_n") == F.col("members")).select(
        "building", "minute", "group_w", F.col("members").cast("int").alias("members"))


def peak_scale(mains: DataFrame, split: dt.datetime = TRAIN_TEST_SPLIT) -> DataFrame:
    """One row: the largest mains minute value of the training window over all buildings."""
    train = before(mains, "minute", split)
    return train.agg(F.max("mains_w").alias("peak_w"), F.countDistinct("building").cast("int").alias("buildings"))


def target_meters(meters: DataFrame, appliance: str = TARGET_APPLIANCE) -> DataFrame:
    """Per building the meter of the target appliance (the lowest number if there are two)."""
    return meters.where(F.col("appliance") == appliance).groupBy("building").agg(F.min("meter").alias("meter"))


def aligned_pairs(readings: DataFrame, meters: DataFrame, appliance: str = TARGET_APPLIANCE) -> DataFrame:
    """Minutes where both the mains and the building's target meter have a value."""
    mains = mains_minutes(readings, meters)
    target = target_meters(meters, appliance)
    app = minute_values(readings.join(target, ["building", "meter"], "left_semi")).where(F.col("power_w").isNotNull())
    return mains.join(app.select("building", "meter", "minute", F.col("power_w").alias("appliance_w")),
                      ["building", "minute"])


def balanced_pool(pairs: DataFrame, split: dt.datetime = TRAIN_TEST_SPLIT) -> DataFrame:
    """Equally many training minutes from each building: its earliest ``n``, with ``n`` the smallest
    aligned count of any building that has one."""
    train = before(pairs, "minute", split)
    counts = train.groupBy("building").agg(F.count(F.lit(1)).alias("_c"))
    # One row per building: the smallest count is taken over that small table.
    quota = counts.withColumn("_n", F.min("_c").over(Window.partitionBy())).select("building", "_n")
    rank = Window.partitionBy("building").orderBy("minute")
    ranked = train.withColumn("_r", F.row_number().over(rank)).join(quota, "building")
    return ranked.where(F.col("_r") <= F.col("_n")).select("building", "minute", "mains_w", "appliance_w")


def good_sections(points: DataFrame, max_gap_s: int = 60, chunk_s: int = 86400) -> DataFrame:
    """Split each building's reading times into sections without a gap longer than ``max_gap_s``.

    ``points`` holds distinct ``(building, ts)``. A two-level scan keeps a building with a very long
    recording off a single task: gaps and section starts are found inside day chunks, and only a
    one-row-per-chunk summary is ordered per building to carry the previous time and the section
    count across chunk borders.
    """
    us = epoch_micros("ts")
    pts = points.withColumn("_chunk", F.floor(us / F.lit(chunk_s * 1_000_000)).cast("long"))
    inner = Window.partitionBy("building", "_chunk").orderBy("ts")
    pts = pts.withColumn("_prev", F.lag("ts").over(inner))
    summary = pts.groupBy("building", "_chunk").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    across = Window.partitionBy("building").orderBy("_chunk")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(across))
    gap = F.lit(max_gap_s * 1_000_000)

    def is_start(prev):
        return prev.isNull() | ((epoch_micros("ts") - epoch_micros_col(prev)) > gap)

    pts = pts.join(summary.select("building", "_chunk", "_prev_last"), ["building", "_chunk"])
    pts = pts.withColumn("_prev", F.coalesce("_prev", "_prev_last"))
    pts = pts.withColumn("_start", is_start(F.col("_prev")).cast("int"))
    starts = pts.groupBy("building", "_chunk").agg(F.sum("_start").alias("_s"))
    starts = starts.withColumn(
        "_before", F.coalesce(F.sum("_s").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("building", "_chunk", "_before")
    running = F.sum("_start").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    numbered = pts.join(starts, ["building", "_chunk"]).withColumn("section_no", (F.col("_before") + running).cast("int"))
    return numbered.groupBy("building", "section_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings")
    )


def epoch_micros_col(c) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
