"""Sub-meter power readings with the meter dimension attached."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import appliance_key, nan_to_null, ntz_literal

# The day the sub-metering campaign is split at: training before it, test from it on.
TRAIN_TEST_SPLIT = dt.datetime(2023, 12, 1)
TARGET_APPLIANCE = "dishwasher"


def meters_dimension(submeters: DataFrame) -> DataFrame:
    """The meter dimension with normalised appliance names; rows equal in (building, meter) are copies."""
    return submeters.dropDuplicates(["building", "meter"]).select(
        "building", "meter", appliance_key("appliance").alias("appliance"), "is_mains", "on_threshold"
    )


def power_readings(power: DataFrame, submeters: DataFrame) -> DataFrame:
    """One row per distinct ``(building, meter, ts)`` with the appliance attached; NaN power is NULL.

    Meters missing from ``submeters`` give no rows. Repeated rows are copies and count once.
    """
    readings = power.dropDuplicates(["building", "meter", "ts"]).select(
        "building", "meter", "ts", nan_to_null("power").alias("power_w")
    )
    return readings.join(meters_dimension(submeters), ["building", "meter"]).select(
        "building", "meter", "ts", "appliance", "is_mains", "on_threshold", "power_w"
    )


def training_window(readings: DataFrame, split: dt.datetime = TRAIN_TEST_SPLIT) -> DataFrame:
    """Readings strictly before the split; the filter reaches the Parquet scan."""
    return readings.where(F.col("ts") < ntz_literal(split))
