"""Next-hour load forecasts that follow meter readings as they stream in, by a saved model.

A micro-batch adds its cleaned readings to a table and forecasts anew the hours that these can change: their own hour,
the seven after it, whose lags reach back to it, and the one before it, whose actual load it is. Forecasts are written
under the batch's number and readers take the latest, so late readings revise them and a repeated batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions import floor_time
from meterflow.models.linear import linear_value
from meterflow.models.fleet import TEST_BLOCK
from meterflow.models.saved import SavedModels
from meterflow.operators.features import HOURLY_LAGS, N_LAGS, lag_arrays
from meterflow.operators.timeseries import hourly_feature_base
from meterflow.sources.meters import clean_readings, read_clean_table, write_clean_table

FORECASTS = "home_id string, ts timestamp_ntz, actual_kw double, predicted_kw double, batch_id long"


def hours_from(time: str, hours: int):
    return F.timestamp_add("HOUR", F.lit(hours), time)


def start_hourly_forecasts(raw_stream: DataFrame, weather: DataFrame, model_folder: str, folder: str, checkpoint_dir: str, name: str = "ridge") -> StreamingQuery:
    """Forecast the hour after every hour with whole lags from a stream of raw meter deliveries, until all that is there is read.

    ``weather`` (home_id, ts and measures) is static. The linear model ``name`` is read from ``model_folder`` once.
    """
    spark = raw_stream.sparkSession
    saved = SavedModels(spark, model_folder)
    fit = saved.linear[name, TEST_BLOCK]
    number = lambda values: F.array(*[F.lit(float(v)) for v in values])

    def forecast(batch: DataFrame, batch_id: int) -> None:
        write_clean_table(clean_readings(batch), f"{folder}/clean", mode="append")
        changed = batch.groupBy("home_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last")).select(
            "home_id", floor_time("first", 3600).alias("first"), floor_time("last", 3600).alias("last"))
        stored = read_clean_table(spark, f"{folder}/clean").join(changed, "home_id")
        near = stored.where((F.col("ts") >= hours_from("first", -N_LAGS)) & (F.col("ts") < hours_from("last", N_LAGS + 1)))
        rows = lag_arrays(hourly_feature_base(near.drop("first", "last"), weather), whole=False)
        x = F.flatten(F.array(*[F.col(lags) for lags, _ in HOURLY_LAGS]))
        scaled = F.zip_with(F.zip_with(x, number(saved.medians), lambda v, m: v - m), number(saved.scales), lambda v, s: v / s)
        value = linear_value("x", number(fit.weights), F.lit(fit.intercept))  # NULL if a lag is
        found = rows.withColumn("x", scaled).join(changed, "home_id").where((F.col("ts") >= hours_from("first", -1)) & (F.col("ts") < hours_from("last", N_LAGS)))
        found.select("home_id", "ts", F.col("label_kw").alias("actual_kw"), value.alias("predicted_kw"), F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("append").parquet(f"{folder}/forecasts")

    writer = raw_stream.writeStream.foreachBatch(forecast).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).queryName("hourly_forecasts").start()


def read_hourly_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest forecast of every hour: home_id, ts, target_ts, actual_kw (NULL if not metered yet) and predicted_kw."""
    stored = spark.read.schema(FORECASTS).parquet(f"{folder}/forecasts")
    latest = stored.groupBy("home_id", "ts").agg(F.max_by(F.struct("actual_kw", "predicted_kw"), "batch_id").alias("f"))
    return latest.where("f.predicted_kw IS NOT NULL").select("home_id", "ts", hours_from("ts", 1).alias("target_ts"), "f.actual_kw", "f.predicted_kw")
