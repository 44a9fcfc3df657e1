"""Delivered load forecasts: one prediction per home, model and target half-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import nan_to_null


def clean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Model names trimmed and lower-cased ('XGB ' is 'xgb'); repeated rows once; NULL stays NULL.

    Rows equal in ``(home_id, model, target_ts)`` are copies, so any one of them is the row.
    """
    named = forecasts.select(
        "home_id",
        F.lower(F.trim("model")).alias("model"),
        "target_ts",
        nan_to_null("prediction").alias("prediction"),
    )
    return named.groupBy("home_id", "model", "target_ts").agg(F.first("prediction").alias("prediction"))
