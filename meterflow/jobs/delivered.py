"""Jobs over delivered forecasts: a fixed-weight blend, a leaderboard and a trailing review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import floor_time
from meterflow.jobs.common import clean_meter, forecasts
from meterflow.sources.meters import valid_loads

# Fixed blend weights of the delivered models (not normalised; they sum to 0.997).
BLEND_WEIGHTS = {
    "enet": 0.045, "lasso": 0.05, "ridge": 0.05, "svr": 0.1, "gbr": 0.15, "xgb": 0.1, "lgbm": 0.001,
    "ada": 0.0, "extra": 0.0005, "bag": 0.0005, "stack": 0.5,
}


def blend(cleaned: DataFrame, weights: dict[str, float] = BLEND_WEIGHTS) -> DataFrame:
    """Per home and target half-hour: the weighted sum of the non-NULL predictions (unlisted models weigh 0).

    The weights are a literal map column, so no join is needed.
    """
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    present = cleaned.where(F.col("prediction").isNotNull())
    weighted = present.withColumn("_w", F.coalesce(F.element_at(wmap, F.col("model")), F.lit(0.0)))
    return weighted.groupBy("home_id", "target_ts").agg(
        F.sum(F.col("_w") * F.col("prediction")).alias("blended_kw"),
        F.count(F.lit(1)).cast("int").alias("models_used"),
    )


def half_hour_actuals(clean: DataFrame) -> DataFrame:
    """Mean valid load per home and half-hour ``[t, t+30min)``."""
    return valid_loads(clean).groupBy("home_id", floor_time("ts", 1800).alias("target_ts")).agg(
        F.avg("load_kw").alias("actual_kw"))


def scored_pairs(cleaned: DataFrame, clean: DataFrame) -> DataFrame:
    """Forecast rows with a non-NULL prediction and a metered actual for the same half-hour."""
    return cleaned.where(F.col("prediction").isNotNull()).join(half_hour_actuals(clean), ["home_id", "target_ts"])


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each home's delivered forecasts into one with fixed model weights."""
    return blend(forecasts(spark, data_dir))


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered models ranked by mean absolute error against metered half-hour demand."""
    pairs = scored_pairs(forecasts(spark, data_dir), clean_meter(spark, data_dir))
    board = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(F.col("prediction") - F.col("actual_kw"))).alias("mae_kw"))
    # One row per model: ranking this small table in one partition is bounded by the model count.
    return board.withColumn("rank_no", F.row_number().over(Window.orderBy("mae_kw", "model")).cast("int"))


def trailing_actual_vs_predicted(spark: SparkSession, data_dir: str, n: int = 48) -> DataFrame:
    """The latest ``n`` scored half-hours per home and model, actual next to predicted."""
    pairs = scored_pairs(forecasts(spark, data_dir), clean_meter(spark, data_dir))
    w = Window.partitionBy("home_id", "model").orderBy(F.desc("target_ts"))
    return pairs.withColumn("back_no", F.row_number().over(w).cast("int")).where(F.col("back_no") <= n).select(
        "home_id", "model", "target_ts", "back_no", "actual_kw", F.col("prediction").alias("predicted_kw"))
