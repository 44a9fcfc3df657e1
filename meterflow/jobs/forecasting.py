"""Fleet forecasting jobs: one model per kind for all homes, next-hour load from 72 lag features.

Rows: lag features of the dense hourly table; the last fifth of each home (in time) is test. Inputs are
robust-scaled with train-row medians and quartile ranges. ``trees`` sets the number of trees by model name
(default: ``ensembles.PRESETS``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.jobs.features import hourly, persistence_errors
from meterflow.models import data as md
from meterflow.models.boosting import importances
from meterflow.models.fleet import MODELS, FleetModels, with_blocks
from meterflow.models.saved import SavedModels, save_models
from meterflow.operators import features as feat
from meterflow.operators.splits import chrono_split as chrono_split_rows
from meterflow.operators.splits import expanding_folds as expanding_fold_rows
from meterflow.operators.timeseries import daily_feature_base as daily_of_hourly
from meterflow.session import checkpoint_root, new_output_dir

class Prepared:
    """The scaled training table of a data folder, persisted once for every model of a job."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None,
                 features: list[str] = md.FEATURES):
        """``raw`` (home_id, ts, label_kw, split, test_fold, x) defaults to the hourly lag table."""
        if raw is None:
            raw = md.training_table(feat.lag_features(hourly(spark, data_dir)))
        checkpoint_root(spark)
        self.raw = raw = raw.checkpoint()
        self.stats = md.robust_stats(raw, features).checkpoint()
        self.medians, self.scales = md.stats_arrays(self.stats, features)
        self.table = with_blocks(md.scaled(raw, self.medians, self.scales))


def _output(pred: DataFrame) -> DataFrame:
    return pred.select("home_id", "ts", F.timestamp_add("HOUR", F.lit(1), "ts").alias("target_ts"),
                       F.col("label_kw").alias("actual_kw"), "predicted_kw")


def _forecast(spark: SparkSession, data_dir: str, name: str, trees: dict[str, int] | None = None) -> DataFrame:
    models = FleetModels(Prepared(spark, data_dir).table, [name], folds=False, trees=trees)
    return _output(models.predictions().where(F.col("split") == "test"))


def ridge_forecast(spark, data_dir):
    """Ridge regression, penalty chosen by expanding-fold validation."""
    return _forecast(spark, data_dir, "ridge")


def lasso_forecast(spark, data_dir):
    """Lasso regression, penalty chosen by expanding-fold validation."""
    return _forecast(spark, data_dir, "lasso")


def elastic_net_forecast(spark, data_dir):
    """Elastic net, penalty and mix chosen by expanding-fold validation."""
    return _forecast(spark, data_dir, "elastic_net")


def kernel_forecast(spark, data_dir):
    """Approximate RBF kernel regression on random Fourier features."""
    return _forecast(spark, data_dir, "kernel")


def boosted_trees_robust(spark, data_dir, trees: dict[str, int] | None = None):
    """Gradient-boosted trees with a loss robust to outliers, square-root feature share."""
    return _forecast(spark, data_dir, "boosted_robust", trees)


def boosted_trees_shallow(spark, data_dir, trees: dict[str, int] | None = None):
    """Many shallow boosted trees on row and feature subsamples."""
    return _forecast(spark, data_dir, "boosted_shallow", trees)


def boosted_trees_subsampled(spark, data_dir, trees: dict[str, int] | None = None):
    """Depth-4 boosted trees on 70% row and feature samples."""
    return _forecast(spark, data_dir, "boosted_subsampled", trees)


def adaboost_forecast(spark, data_dir, trees: dict[str, int] | None = None):
    """AdaBoost.R2 over depth-3 trees."""
    return _forecast(spark, data_dir, "adaboost", trees)


def random_trees_forecast(spark, data_dir, trees: dict[str, int] | None = None):
    """Randomised trees grown on all rows, averaged."""
    return _forecast(spark, data_dir, "random_trees", trees)


def bagged_trees_forecast(spark, data_dir, trees: dict[str, int] | None = None):
    """Fully grown trees on bootstrap samples, averaged."""
    return _forecast(spark, data_dir, "bagged_trees", trees)


def stacked_forecast(spark, data_dir, trees: dict[str, int] | None = None):
    """Nine models' out-of-fold predictions plus the features feed a boosted meta-model; the nine are refitted
    on all train rows to predict the test rows."""
    return _forecast(spark, data_dir, "stack", trees)


def robust_scaled_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lag features scaled by train-row median and quartile range; the statistics are written as a table."""
    out_dir = out_dir or new_output_dir(spark, "robust_scaled_features")
    prep = Prepared(spark, data_dir)
    prep.stats.write.mode("errorifexists").parquet(f"{out_dir}/scaling")
    arrays = [F.slice("x", feat.N_LAGS * i + 1, feat.N_LAGS).alias(name) for i, (name, _) in enumerate(feat.HOURLY_LAGS)]
    return prep.table.select("home_id", "ts", "label_kw", *arrays)


def robust_scale_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of every lag feature from a mergeable sketch (``percentile_approx``), rank error <= n/accuracy."""
    raw = md.training_table(feat.lag_features(hourly(spark, data_dir))).where(F.col("split") == "train")
    names = F.array(*[F.lit(n) for n in md.FEATURES])
    long = raw.select(F.explode(F.arrays_zip(names.alias("feature"), F.col("x").alias("value"))).alias("_z")).select("_z.*")
    q = long.groupBy("feature").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("feature", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def feature_importance(spark: SparkSession, data_dir: str, trees: dict[str, int] | None = None) -> DataFrame:
    """Error that splits on each lag feature remove in the robust boosted trees, largest scaled to 100."""
    models = FleetModels(Prepared(spark, data_dir).table, ["boosted_robust"], folds=False, trees=trees)
    found = importances(models.boosted, len(md.FEATURES))
    top = found.max() or 1.0
    rows = [(name, float(v * 100.0 / top)) for name, v in zip(md.FEATURES, found)]
    return spark.createDataFrame(rows, "feature string, importance double")


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most important lag features (ties by name)."""
    imp = feature_importance(spark, data_dir)
    # 72 rows: a global ranking of this small table is bounded by the feature count.
    ranked = imp.withColumn("rank_no", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))
    return ranked.where(F.col("rank_no") <= n).select("rank_no", "feature", "importance")


def forecast_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour of every home's last full day forecast one hour ahead with the fitted ridge model."""
    models = FleetModels(Prepared(spark, data_dir).table, ["ridge"], folds=False)
    rows = models.predictions(last_fit=True).withColumn("_day", F.to_date("ts"))
    full = rows.groupBy("home_id", "_day").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 24)
    last = full.groupBy("home_id").agg(F.max("_day").alias("_day"))
    return _output(rows.join(last, ["home_id", "_day"]))


def _mean_error():
    return F.avg(F.abs(F.col("predicted_kw") - F.col("label_kw")))


def cross_validated_mae(spark: SparkSession, data_dir: str, models: list[str] = MODELS,
                        trees: dict[str, int] | None = None) -> DataFrame:
    """Mean and population spread of fold MAE over the ten expanding folds, per model."""
    fitted = FleetModels(Prepared(spark, data_dir).table, models, folds=True, trees=trees)
    tested = fitted.predictions().where(F.col("block").between(0, 9))
    maes = tested.groupBy("model", "block").agg(_mean_error().alias("_mae"))
    return maes.groupBy("model").agg(F.count(F.lit(1)).cast("int").alias("folds"), F.avg("_mae").alias("mae_mean"),
                                     F.stddev_pop("_mae").alias("mae_std"))


SAME_DAY_FEATURES = ["temperature", "wind_speed", "humidity", "pressure_log", "cloud_cover", "wind_bearing",
                     "precip_intensity", "dew_point"]


def same_day_load_estimate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           models: list[str] = MODELS, trees: dict[str, int] | None = None) -> DataFrame:
    """Each day's mean load estimated from the same day's weather; models ranked on held-out days.

    Rows are daily feature rows with a load and all eight weather columns. The last fifth of each
    home's days is test. Every model is fitted on the pooled train rows of the fleet; the persistence
    baseline is the load two rows earlier. The daily feature table and each model's test predictions
    are written under ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "same_day_load_estimate")
    daily = daily_of_hourly(hourly(spark, data_dir))
    daily.write.mode("errorifexists").parquet(f"{out_dir}/daily_features")
    daily = spark.read.parquet(f"{out_dir}/daily_features")
    cols = ["load_kw", *SAME_DAY_FEATURES]
    rows = daily.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False)).withColumnRenamed("day", "ts")
    split = chrono_split_rows(rows)
    train = expanding_fold_rows(split.where(F.col("split") == "train")).select("home_id", "ts", "test_fold")
    raw = split.join(train, ["home_id", "ts"], "left").select(
        "home_id", "ts", F.col("load_kw").alias("label_kw"), "split", "test_fold",
        F.array(*[F.col(c) for c in SAME_DAY_FEATURES]).alias("x"))
    prep = Prepared(spark, data_dir, raw=raw, features=SAME_DAY_FEATURES)
    found = FleetModels(prep.table, models, folds=False, trees=trees).predictions(last_fit=True)
    found.where(F.col("split") == "test").select("home_id", F.col("ts").alias("day"), "label_kw", "predicted_kw", "model") \
        .write.mode("errorifexists").partitionBy("model").parquet(f"{out_dir}/test_predictions")
    w = Window.partitionBy("home_id").orderBy("ts")
    base = prep.table.withColumn("predicted_kw", F.lag("label_kw", 2).over(w)).where(F.col("predicted_kw").isNotNull())
    columns = ["model", "split", "label_kw", "predicted_kw"]
    scored = found.select(columns).unionByName(base.withColumn("model", F.lit("baseline")).select(columns))
    board = scored.groupBy("model", "split").agg(_mean_error().alias("mae_kw"))
    rank = Window.partitionBy("split").orderBy(F.col("mae_kw").asc_nulls_last(), "model")
    return board.withColumn("rank_no", F.row_number().over(rank).cast("int"))


BLEND = {"elastic_net": .045, "lasso": .05, "ridge": .05, "kernel": .1, "boosted_robust": .15, "boosted_subsampled": .1, "boosted_shallow": .001,
         "adaboost": 0.0, "random_trees": .0005, "bagged_trees": .0005, "stack": .5}


def hourly_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, models: list[str] = MODELS,
                        trees: dict[str, int] | None = None) -> DataFrame:
    """From raw readings and weather to trained models, a blend and a board of errors by split.

    Writes the hourly feature table, every fitted model, the test predictions of each model and the board under
    ``out_dir``. Predictions in sample and of the test rows come from the saved models, read back. Split 'cv' is the mean over
    the ten expanding folds. The blend needs all models; the baseline predicts the load of two hours earlier.
    """
    out_dir = out_dir or new_output_dir(spark, "hourly_forecast_job")
    hourly(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/hourly_features")
    hours = spark.read.parquet(f"{out_dir}/hourly_features")
    prep = Prepared(spark, data_dir, raw=md.training_table(feat.lag_features(hours)))
    fitted = FleetModels(prep.table, models, folds=True, trees=trees)
    save_models(fitted, prep.medians, prep.scales, f"{out_dir}/models")
    folds = fitted.predictions().where(F.col("block").between(0, 9)).groupBy("model", "block").agg(_mean_error().alias("mae_kw"))
    board = [folds.groupBy("model").agg(F.avg("mae_kw").alias("mae_kw")).withColumn("split", F.lit("cv"))]

    columns = ["home_id", "ts", "split", "label_kw", "model", "predicted_kw"]
    found = SavedModels(spark, f"{out_dir}/models").predict(prep.raw).select(columns)
    if set(BLEND) <= set(models):
        weight = F.element_at(F.create_map(*[F.lit(v) for item in BLEND.items() for v in item]), F.col("model"))
        blend = found.groupBy("home_id", "ts", "split", "label_kw").agg((F.sum(F.col("predicted_kw") * weight)).alias("predicted_kw"))
        found = found.unionByName(blend.withColumn("model", F.lit("blend")))
    found.write.mode("errorifexists").partitionBy("split", "model").parquet(f"{out_dir}/predictions")
    board.append(spark.read.parquet(f"{out_dir}/predictions").groupBy("model", "split").agg(_mean_error().alias("mae_kw")))
    baseline = persistence_errors(hours).agg(F.try_divide(F.sum(F.col("mae_kw") * F.col("test_rows")), F.sum("test_rows")).alias("mae_kw"))
    board.append(baseline.select(F.lit("baseline").alias("model"), F.lit("test").alias("split"), "mae_kw"))

    rank = Window.partitionBy("split").orderBy("mae_kw", "model")
    ranked = reduce(DataFrame.unionByName, board).withColumn("rank_no", F.row_number().over(rank).cast("int"))
    ranked.select("model", "split", "mae_kw", "rank_no").write.mode("errorifexists").parquet(f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard")
