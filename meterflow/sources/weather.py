"""Hourly weather per home in the home's local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import log_positive, nan_to_null, ntz_from_epoch_seconds

WEATHER_COLUMNS = [
    "home_id", "ts", "temperature", "apparent_temperature", "humidity", "pressure", "pressure_log", "wind_speed",
    "wind_bearing", "cloud_cover", "precip_intensity", "precip_probability", "dew_point", "visibility",
]
_MEASURES = [c for c in WEATHER_COLUMNS[2:] if c != "pressure_log"]


def clean_weather(weather: DataFrame, homes: DataFrame) -> DataFrame:
    """One row per home and weather hour present, in local wall-clock time, without text columns.

    ``ts`` is the UTC instant ``time`` moved by the home's fixed ``utc_offset_hours``. Repeated rows of
    a ``(location_id, time)`` are copies and count once; missing hours stay missing.
    ``homes`` is a one-row-per-home dimension; Spark broadcasts it when its size estimate is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    hourly = weather.dropDuplicates(["location_id", "time"]).select(
        "location_id", "time", *[nan_to_null(c).alias(c) for c in _MEASURES]
    )
    joined = hourly.join(homes.select("home_id", "location_id", "utc_offset_hours"), "location_id")
    local_ts = ntz_from_epoch_seconds(F.col("time") + F.col("utc_offset_hours").cast("long") * 3600)
    measures = [log_positive("pressure").alias(c) if c == "pressure_log" else F.col(c) for c in WEATHER_COLUMNS[2:]]
    return joined.select("home_id", local_ts.alias("ts"), *measures)
