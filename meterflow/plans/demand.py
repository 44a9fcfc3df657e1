"""Demand per home over fixed two-week planning periods, as arrays of half-hour slots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import add_seconds, epoch_micros, floor_time, ntz_literal
from meterflow.sources.meters import valid_loads

# Planning periods start at this boundary plus a multiple of 14 days and hold 672 half-hour slots.
PERIOD_ORIGIN = dt.datetime(2023, 10, 2)
PERIOD_DAYS = 14
SLOT_MINUTES = 30
SLOTS = PERIOD_DAYS * 24 * 60 // SLOT_MINUTES
FORECAST_SLOTS = 681

_PERIOD_US = PERIOD_DAYS * 86400 * 1_000_000
SLOT_US = SLOT_MINUTES * 60 * 1_000_000
ORIGIN_US = int((PERIOD_ORIGIN - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def period_start(period: Column) -> Column:
    """Start of the planning period with this number, counted from 0."""
    return F.timestamp_add("DAY", (period * PERIOD_DAYS).cast("int"), ntz_literal(PERIOD_ORIGIN))


def with_period_slot(df: DataFrame, ts: str) -> DataFrame:
    """Add ``period_start`` and the 1-based ``slot`` of the period holding ``ts``; rows before the first period go."""
    since = epoch_micros(ts) - F.lit(ORIGIN_US)
    period = F.floor(since / F.lit(_PERIOD_US)).cast("long")
    slot = (F.floor((since - period * F.lit(_PERIOD_US)) / F.lit(SLOT_US)) + 1).cast("int")
    return df.where(since >= 0).withColumn("period_start", period_start(period)).withColumn("slot", slot)


def demand_arrays(clean: DataFrame) -> DataFrame:
    """One row per (home, period) with a valid reading: ``demand`` and ``observed`` arrays of 672 slots.

    A slot's demand is the mean of its valid loads, 0 when it has none. The slot means are a
    partial-then-final hash aggregate; the second grouping only moves one row per slot.
    """
    slots = with_period_slot(valid_loads(clean).select("home_id", "ts", "load_kw"), "ts")
    means = slots.groupBy("home_id", "period_start", "slot").agg(F.avg("load_kw").alias("demand_kw"))
    per_period = means.groupBy("home_id", "period_start").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "demand_kw"))).alias("_m")
    )
    every = F.sequence(F.lit(1), F.lit(SLOTS))
    return per_period.select(
        "home_id",
        "period_start",
        F.transform(every, lambda s: F.coalesce(F.element_at("_m", s), F.lit(0.0))).alias("demand"),
        F.transform(every, lambda s: F.element_at("_m", s).isNotNull()).alias("observed"),
    )


def demand_slots(arrays: DataFrame) -> DataFrame:
    """The long form of :func:`demand_arrays`: one row per (home, period, slot)."""
    exploded = arrays.select(
        "home_id", "period_start", F.posexplode_outer(F.arrays_zip("demand", "observed")).alias("_i", "_v")
    )
    return exploded.select(
        "home_id",
        "period_start",
        (F.col("_i") + 1).cast("int").alias("slot"),
        add_seconds("period_start", F.col("_i") * (SLOT_MINUTES * 60)).alias("slot_ts"),
        F.col("_v.demand").alias("demand_kw"),
        F.col("_v.observed").alias("observed"),
    )


def forecast_arrays(forecasts: DataFrame) -> DataFrame:
    """One row per (home, model, period) with a forecast in the period: ``forecast`` of 681 slots.

    Slot ``t`` is the half-hour ``period_start + 30(t-1) min``; the last 9 slots reach into the next
    period, so each forecast row also serves the period before it. Missing or NULL is 0.
    """
    rows = with_period_slot(forecasts.select("home_id", "model", "target_ts", "prediction"), "target_ts")
    own = rows.select("home_id", "model", "period_start", "slot", "prediction", F.lit(True).alias("own"))
    spill = rows.where(F.col("slot") <= FORECAST_SLOTS - SLOTS).select(
        "home_id",
        "model",
        F.timestamp_add("DAY", F.lit(-PERIOD_DAYS), "period_start").alias("period_start"),
        (F.col("slot") + SLOTS).alias("slot"),
        "prediction",
        F.lit(False).alias("own"),
    )
    grouped = own.unionByName(spill).groupBy("home_id", "model", "period_start").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "prediction"))).alias("_m"),
        F.max("own").alias("_own"),
    )
    every = F.sequence(F.lit(1), F.lit(FORECAST_SLOTS))
    return grouped.where("_own").select(
        "home_id",
        "model",
        "period_start",
        F.transform(every, lambda s: F.coalesce(F.element_at("_m", s), F.lit(0.0))).alias("forecast"),
        F.aggregate(
            every, F.lit(0), lambda acc, s: acc + F.when(
                (s <= SLOTS) & F.element_at("_m", s).isNotNull(), 1).otherwise(0)
        ).alias("covered"),
    )


def hourly_observed_demand(clean: DataFrame) -> DataFrame:
    """Per home, the array of hourly mean loads over observed hours only, in time order."""
    hours = valid_loads(clean).select("home_id", floor_time("ts", 3600).alias("hour"), "load_kw")
    means = hours.groupBy("home_id", "hour").agg(F.avg("load_kw").alias("demand_kw"))
    return means.groupBy("home_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("hour", "demand_kw"))), lambda e: e["demand_kw"]).alias(
            "demand"
        )
    )
