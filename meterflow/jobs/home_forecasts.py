"""Forecasts for single homes: the coming day of each, and the model that suits each best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.jobs.features import hourly
from meterflow.jobs.forecasting import Prepared
from meterflow.models import data as md
from meterflow.models import linear as lin
from meterflow.models.fleet import FleetModels
from meterflow.operators import features as feat
from meterflow.operators.splits import shuffled_folds
from meterflow.session import checkpoint_root, new_output_dir

DAY_HOURS = 24
HISTORY_HOURS = 7 * DAY_HOURS  # the oldest lag of a day-ahead row
CALENDAR = ["day_of_week", "month", "day", "day_of_year", "week", "quarter", "hour", "hour_x", "hour_y", "day_of_year_x", "day_of_year_y"]
DAY_FEATURES = feat.feature_names(feat.SAME_HOUR_LAGS) + CALENDAR


def day_ahead_rows(hours: DataFrame) -> DataFrame:
    """Rows (home_id, ts, target_ts, label_kw, split, x) to forecast the load 24 hours after ``ts``.

    Of a home's labelled rows the last fifth is 'test'; earlier ones are 'train' if their target is known by the first test
    row's ``ts``. Rows whose target lies after the home's last hour are 'future'. Missing features count as 0.
    """
    home = Window.partitionBy("home_id")
    numbered = hours.withColumn("_n", F.row_number().over(home.orderBy("ts"))).withColumn("_last", F.max("ts").over(home))
    lags = feat.lag_arrays(hours, feat.SAME_HOUR_LAGS, stride=DAY_HOURS, horizon=DAY_HOURS, whole=False)
    calendar = feat.calendar_features(hours).select("home_id", "ts", F.array(*[F.col(c).cast("double") for c in CALENDAR]).alias("_calendar"))
    x = F.transform(F.concat(*[F.col(name) for name, _ in feat.SAME_HOUR_LAGS], "_calendar"), lambda v: F.coalesce(v, F.lit(0.0)))
    rows = numbered.where(F.col("_n") > HISTORY_HOURS).select("home_id", "ts", "_last").join(lags, ["home_id", "ts"]).join(calendar, ["home_id", "ts"]).select(
        "home_id", "ts", F.timestamp_add("HOUR", F.lit(DAY_HOURS), "ts").alias("target_ts"), "_last", "label_kw", x.alias("x"))

    labelled = F.col("label_kw").isNotNull()
    place = F.row_number().over(Window.partitionBy("home_id", labelled).orderBy(F.desc("ts")))
    tested = labelled & (place <= F.ceil(F.count_if(labelled).over(home) * F.lit(0.2)))
    rows = rows.withColumn("_test", tested).withColumn("_first_test", F.min(F.when(F.col("_test"), F.col("ts"))).over(home))
    split = F.when(F.col("_test"), "test").when(labelled & (F.col("target_ts") <= F.col("_first_test")), "train").when(F.col("target_ts") > F.col("_last"), "future")
    return rows.withColumn("split", split).where(F.col("split").isNotNull()).drop("_last", "_test", "_first_test")


def day_ahead_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from the same hour on past days, check on held-out days, and forecast each home's coming 24 hours.

    One elastic net for the fleet, its penalty and mix chosen over ten shuffled folds. The fitted model and the coming
    day's forecasts are written under ``out_dir``. Without any training rows there is no forecast.
    """
    out_dir = out_dir or new_output_dir(spark, "day_ahead_forecast_job")
    checkpoint_root(spark)
    rows = day_ahead_rows(hourly(spark, data_dir).checkpoint()).checkpoint()
    stats = md.robust_stats(rows, DAY_FEATURES).checkpoint()
    if stats.isEmpty():
        return rows.where("false").select("home_id", "ts", "target_ts", "split", F.col("label_kw").alias("actual_kw"), F.lit(0.0).alias("predicted_kw"))
    medians, scales = md.stats_arrays(stats, DAY_FEATURES)
    train = md.scaled(rows.where(F.col("split") == "train"), medians, scales)
    folds = shuffled_folds(train.select("home_id", "ts")).withColumnRenamed("fold", "test_fold")
    grams = lin.gram_by_block(train.join(folds, ["home_id", "ts"]))
    fit, (alpha, ratio), _ = lin.elastic_net(grams, lin.shuffled_fold_grams(grams))
    model = [(alpha, ratio, fit.intercept, fit.weights.tolist(), medians, scales)]
    spark.createDataFrame(model, "alpha double, l1_ratio double, intercept double, weights array<double>, medians array<double>, scales array<double>") \
        .write.mode("errorifexists").parquet(f"{out_dir}/model")

    asked = md.scaled(rows.where(F.col("split") != "train"), medians, scales)
    weights = F.array(*[F.lit(float(w)) for w in fit.weights])
    found = asked.select("home_id", "ts", "target_ts", "split", F.col("label_kw").alias("actual_kw"),
                         lin.linear_value("x", weights, F.lit(fit.intercept)).alias("predicted_kw"))
    found.where(F.col("split") == "future").write.mode("errorifexists").parquet(f"{out_dir}/coming_day")
    return found


OWN_MODEL = "home_id string, alpha double, intercept double, weights array<double>, medians array<double>, scales array<double>"
LEAST_ROWS = 11  # for ten folds


def fit_home(rows: pd.DataFrame) -> pd.DataFrame:
    """A home's own ridge model from its train rows: scaling, penalty choice over its expanding folds, and final fit."""
    rows = rows.sort_values("ts")
    if len(rows) < LEAST_ROWS:
        return pd.DataFrame(columns=[c.split()[0] for c in OWN_MODEL.split(", ")])
    x, y = np.vstack(rows["x"].to_numpy()), rows["label_kw"].to_numpy(float)
    low, medians, high = np.quantile(x, [0.25, 0.5, 0.75], axis=0)
    scales = np.where(high == low, 1.0, high - low)
    z = np.column_stack([np.ones(len(x)), (x - medians) / scales, y])
    fold = rows["test_fold"].fillna(lin.LEADING).to_numpy(int)
    grams = {int(k): z[fold == k].T @ z[fold == k] for k in np.unique(fold)}
    fit, alpha, _ = lin.ridge(grams)
    return pd.DataFrame([{"home_id": rows["home_id"].iloc[0], "alpha": alpha, "intercept": fit.intercept, "weights": fit.weights,
                          "medians": medians, "scales": scales}])


def home_model_choice(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare each home's own ridge model, the fleet's and persistence on its test rows, and choose the best.

    A home's rows are bounded by its hours, so one task fits one home. Own models and the chosen forecaster's test
    predictions are written under ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "home_model_choice")
    prep = Prepared(spark, data_dir)
    train = prep.raw.where(F.col("split") == "train")
    train.groupBy("home_id").applyInPandas(fit_home, OWN_MODEL).write.mode("errorifexists").parquet(f"{out_dir}/models")
    own = spark.read.schema(OWN_MODEL).parquet(f"{out_dir}/models")

    fleet = FleetModels(prep.table, ["ridge"], folds=False).predictions().select("home_id", "ts", F.col("predicted_kw").alias("fleet_kw"))
    scaled = F.zip_with(F.zip_with("x", "medians", lambda v, m: v - m), "scales", lambda v, s: v / s)
    test = prep.raw.where(F.col("split") == "test").join(own, "home_id", "left").join(fleet, ["home_id", "ts"])
    test = test.withColumn("persistence_kw", F.col("x")[1]).withColumn("x", scaled).withColumn("own_kw", lin.linear_value("x", F.col("weights"), F.col("intercept")))
    names = ["own", "fleet", "persistence"]
    test = test.select("home_id", "ts", "label_kw", *[f"{n}_kw" for n in names]).checkpoint()

    error = lambda name: F.avg(F.abs(F.col(f"{name}_kw") - F.col("label_kw"))).alias(f"{name}_mae_kw")
    errors = test.groupBy("home_id").agg(F.count(F.lit(1)).alias("test_rows"), *[error(n) for n in names])
    lowest = F.least(*[f"{n}_mae_kw" for n in names])
    chosen = errors.withColumn("choice", F.coalesce(*[F.when(F.col(f"{n}_mae_kw") == lowest, n) for n in names]))
    value = F.coalesce(*[F.when(F.col("choice") == n, F.col(f"{n}_kw")) for n in names])
    test.join(chosen.select("home_id", "choice"), "home_id").select("home_id", "ts", "label_kw", "choice", value.alias("predicted_kw")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/test_predictions")
    return chosen
