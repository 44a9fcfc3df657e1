"""Feature jobs: the hourly and daily tables, profiles, lag features, calendar features and splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import ntz_literal
from meterflow.jobs.common import clean_meter, weather_local
from meterflow.operators import features as feat
from meterflow.operators import profile, splits
from meterflow.operators import timeseries as tsx
from meterflow.sources.meters import clean_readings
from meterflow.sources.tables import read_table
from meterflow.session import new_output_dir

# Columns of the hourly table that are correlated and profiled, in this order.
CORRELATED = [
    "load_kw", "temperature", "humidity", "pressure_log", "wind_speed", "wind_bearing", "cloud_cover",
    "precip_intensity", "precip_probability", "dew_point", "apparent_temperature", "visibility",
]
FORECAST_DAY = dt.date(2024, 1, 15)


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.hourly_feature_base(clean_meter(spark, data_dir), weather_local(spark, data_dir))


def hourly_feature_base(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense hourly load and weather per home, written once for reuse by every forecast job."""
    out_dir = out_dir or new_output_dir(spark, "hourly_feature_base")
    hourly(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/hourly")
    return spark.read.parquet(f"{out_dir}/hourly").select(*tsx.HOURLY_COLUMNS)


def daily_feature_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of the hourly means per home and local day."""
    return tsx.daily_feature_base(hourly(spark, data_dir))


def weekly_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly load sum and mean visibility per home, weeks labelled by their Sunday."""
    return tsx.weekly_summary(hourly(spark, data_dir))


def cadence_harmonized_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load of homes whose meter changed cadence, with the overlap at the switch repaired."""
    return tsx.harmonize_cadence(clean_meter(spark, data_dir), read_table(spark, data_dir, "homes"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-missing counts, minimum and maximum per column of the hourly table."""
    return profile.column_profile(hourly(spark, data_dir), ["ts", *CORRELATED])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of hourly columns, pooled over the fleet."""
    return profile.correlation_matrix(hourly(spark, data_dir), CORRELATED)


def redundant_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column pairs correlated at |r| >= 0.95; the later column can be dropped."""
    return profile.redundant_pairs(correlation_matrix(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour training rows with eight hours of nine measures."""
    return feat.lag_features(hourly(spark, data_dir))


def same_hour_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead training rows with the same hour on the last eight days."""
    return feat.same_hour_lag_features(hourly(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and cyclical features of every hourly row."""
    return feat.calendar_features(hourly(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-feature rows with ``row_no`` and ``split`` (last fifth of each home is 'test')."""
    return splits.chrono_split(feat.lag_features(hourly(spark, data_dir)))


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered train/test split of each home's lag-feature rows."""
    return split_rows(spark, data_dir).select("home_id", "ts", "row_no", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten expanding, time-ordered validation folds over each home's training rows."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return splits.expanding_folds(train).select("home_id", "ts", "position", "test_fold")


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded shuffled folds over the training rows of all homes."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train").select("home_id", "ts")
    return splits.shuffled_folds(train)


def persistence_baseline(spark: SparkSession, data_dir: str, lag: int = 2, history: float = 0.8) -> DataFrame:
    """Per home, the MAE of predicting each test hour with the load ``lag`` rows earlier."""
    return persistence_errors(hourly(spark, data_dir), lag, history)


def persistence_errors(hours: DataFrame, lag: int = 2, history: float = 0.8) -> DataFrame:
    """``persistence_baseline`` of an hourly table."""
    rows = hours.where(F.col("load_kw").isNotNull()).select("home_id", "ts", "load_kw")
    w = Window.partitionBy("home_id").orderBy("ts")
    scored = (
        rows.withColumn("_i", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("home_id")))
        .withColumn("_pred", F.lag("load_kw", lag).over(w))
        .where((F.col("_n") >= 3) & (F.col("_i") > F.floor(F.col("_n") * history)))
    )
    return scored.groupBy("home_id").agg(
        F.count(F.lit(1)).cast("int").alias("test_rows"), F.avg(F.abs(F.col("load_kw") - F.col("_pred"))).alias("mae_kw")
    )


def day_features(spark: SparkSession, data_dir: str, day: dt.date = FORECAST_DAY) -> DataFrame:
    """Lag-feature rows of one local day, lags drawn from the history before it.

    Readings are cut to the day plus the look-back of the lags and the label's hour ahead before cleaning, so the
    filter reaches the scan and the job reads little more than a day's rows.
    """
    start = dt.datetime.combine(day, dt.time())
    lo = start - dt.timedelta(hours=feat.N_LAGS - 1)
    hi = start + dt.timedelta(days=1, hours=1)
    raw = read_table(spark, data_dir, "meter_readings").where((F.col("ts") >= ntz_literal(lo)) & (F.col("ts") < ntz_literal(hi)))
    near = tsx.hourly_feature_base(clean_readings(raw), weather_local(spark, data_dir))
    return feat.day_rows(feat.lag_features(near), day)
