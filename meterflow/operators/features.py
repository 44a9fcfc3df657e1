"""Forecast features over the dense hourly table: lag arrays, labels and calendar features.

The hourly table is a dense per-home spine, so a row lag of ``d`` is exactly ``d`` hours back. Windows
are partitioned by home over hourly rows, whose count per home is bounded by the home's time span.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import ntz_literal

# Measures lagged for the next-hour model, in output order, with the table column each comes from.
HOURLY_LAGS = [
    ("load_lags", "load_kw"), ("temperature_lags", "temperature"), ("wind_speed_lags", "wind_speed"),
    ("humidity_lags", "humidity"), ("pressure_log_lags", "pressure_log"), ("cloud_cover_lags", "cloud_cover"),
    ("wind_bearing_lags", "wind_bearing"), ("precip_intensity_lags", "precip_intensity"),
    ("dew_point_lags", "dew_point"),
]
# The day-ahead model adds precipitation probability.
SAME_HOUR_LAGS = HOURLY_LAGS + [("precip_probability_lags", "precip_probability")]
N_LAGS = 8


def lag_arrays(hourly: DataFrame, lags=HOURLY_LAGS, n: int = N_LAGS, stride: int = 1, horizon: int = 1,
               whole: bool = True) -> DataFrame:
    """Training rows: for each measure an array of its value ``stride*d`` rows back (d = 0..n-1) and
    ``label_kw`` = load ``horizon`` rows ahead. Rows with any NULL lag or label are dropped unless ``whole`` is
    False, so lags never reach across homes or gaps."""
    w = Window.partitionBy("home_id").orderBy("ts")
    cols = []
    for name, src in lags:
        cols.append(F.array(*[F.col(src) if d == 0 else F.lag(src, stride * d).over(w) for d in range(n)]).alias(name))
    label = F.lead("load_kw", horizon).over(w).alias("label_kw")
    rows = hourly.select("home_id", "ts", label, *cols)
    if not whole:
        return rows
    complete = F.col("label_kw").isNotNull()
    for name, _ in lags:
        complete = complete & F.forall(name, lambda v: v.isNotNull())
    return rows.where(complete)


def lag_features(hourly: DataFrame) -> DataFrame:
    """Next-hour rows: nine measures for the hour and the seven before it, labelled with next-hour load."""
    return lag_arrays(hourly)


def same_hour_lag_features(hourly: DataFrame) -> DataFrame:
    """Day-ahead rows: the same hour on each of the last eight days, labelled with load 24 hours later."""
    return lag_arrays(hourly, SAME_HOUR_LAGS, stride=24, horizon=24)


def feature_names(lags=HOURLY_LAGS, n: int = N_LAGS) -> list[str]:
    """Flat names of the lag features, one per array and element: ``load_lags_0`` ... ."""
    return [f"{name}_{d}" for name, _ in lags for d in range(n)]


def day_rows(features: DataFrame, day: dt.date, look_back_hours: int = N_LAGS) -> DataFrame:
    """The feature rows whose ``ts`` falls on ``day``; lags were taken over the whole history."""
    start = dt.datetime.combine(day, dt.time())
    return features.where((F.col("ts") >= ntz_literal(start)) & (F.col("ts") < ntz_literal(start + dt.timedelta(days=1))))


def calendar_features(hourly: DataFrame) -> DataFrame:
    """Calendar and cyclical features of every hourly row (Monday is day 0; 365-day year cycle)."""
    ts = F.col("ts")
    hour = F.hour(ts)
    doy = F.dayofyear(ts)
    two_pi = 2 * math.pi
    return hourly.select(
        "home_id", "ts",
        F.weekday(ts).alias("day_of_week"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        doy.alias("day_of_year"), F.weekofyear(ts).alias("week"), F.quarter(ts).alias("quarter"), hour.alias("hour"),
        F.sin(F.lit(two_pi) * hour / 24).alias("hour_x"), F.cos(F.lit(two_pi) * hour / 24).alias("hour_y"),
        F.sin(F.lit(two_pi) * doy / 365).alias("day_of_year_x"), F.cos(F.lit(two_pi) * doy / 365).alias("day_of_year_y"),
    )
