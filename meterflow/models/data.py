"""The training table: lag features with split, validation block and robust scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators import features as feat
from meterflow.operators.splits import chrono_split, expanding_folds

FEATURES = feat.feature_names()


def training_table(lag_rows: DataFrame, k: int = 10) -> DataFrame:
    """Lag rows with ``split``, the expanding ``test_fold`` of train rows and a flat ``x`` array of 72."""
    split = chrono_split(lag_rows)
    train = expanding_folds(split.where(F.col("split") == "train"), k).select("home_id", "ts", "test_fold")
    flat = F.flatten(F.array(*[F.col(name) for name, _ in feat.HOURLY_LAGS]))
    return split.join(train, ["home_id", "ts"], "left").select(
        "home_id", "ts", "label_kw", "split", "test_fold", flat.alias("x"))


def exact_quantiles(long: DataFrame, qs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per ``feature``.

    ``long`` has (feature, value) rows, NULLs excluded. Equal values are counted first, so a frequent value is
    one row. The distinct values are range-partitioned; running counts within a partition, shifted by the
    counts of the partitions before it, give each value's ranks, so no feature is collected in one place.
    """
    parts = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    # Written once: both uses below must see the same partitions.
    ranged = counts.repartitionByRange(parts, "feature", "value").withColumn("_pid", F.spark_partition_id()).checkpoint()
    # At most one row per partition and feature boundary.
    sums = ranged.groupBy("feature", "_pid").agg(F.sum("_c").alias("_s"))
    feature = Window.partitionBy("feature")
    offsets = sums.select("feature", "_pid", F.sum("_s").over(feature).alias("_n"),
                          (F.sum("_s").over(feature.orderBy("_pid")) - F.col("_s")).alias("_off"))
    running = F.sum("_c").over(Window.partitionBy("feature", "_pid").orderBy("value"))
    ranked = ranged.join(F.broadcast(offsets), ["feature", "_pid"]).withColumn("_end", F.col("_off") + running)
    wanted = ranked.withColumn("q", F.explode(F.array(*[F.lit(q) for q in qs]))).withColumn("_h", (F.col("_n") - 1) * F.col("q"))

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("value")))

    got = wanted.groupBy("feature", "q", "_h").agg(at(F.floor("_h")).alias("_lo"), at(F.ceil("_h")).alias("_hi"))
    return got.select("feature", "q", (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).alias("value"))


def robust_stats(table: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature of the train rows: median, quartiles and the scale (IQR, or 1 when it is 0)."""
    names = F.array(*[F.lit(n) for n in features])
    long = table.where(F.col("split") == "train").select(
        F.explode(F.arrays_zip(names.alias("feature"), F.col("x").alias("value"))).alias("_z")).select("_z.*")
    q = exact_quantiles(long, [0.25, 0.5, 0.75])
    wide = q.groupBy("feature").agg(
        F.first(F.when(F.col("q") == 0.25, F.col("value")), True).alias("p25"),
        F.first(F.when(F.col("q") == 0.5, F.col("value")), True).alias("median"),
        F.first(F.when(F.col("q") == 0.75, F.col("value")), True).alias("p75"),
    )
    return wide.withColumn("scale", F.when(F.col("p75") == F.col("p25"), F.lit(1.0)).otherwise(F.col("p75") - F.col("p25")))


def stats_arrays(stats: DataFrame, features: list[str] = FEATURES) -> tuple[list[float], list[float]]:
    """Medians and scales in feature order (one number per feature each: fitted parameters, collected once)."""
    rows = {r["feature"]: r for r in stats.collect()}
    return [rows[n]["median"] for n in features], [rows[n]["scale"] for n in features]


def scaled(table: DataFrame, medians: list[float], scales: list[float]) -> DataFrame:
    """Replace ``x`` by ``(x - median) / scale`` element-wise (literal arrays, no join)."""
    med = F.array(*[F.lit(float(m)) for m in medians])
    sc = F.array(*[F.lit(float(s)) for s in scales])
    return table.withColumn("x", F.zip_with(F.zip_with("x", med, lambda v, m: v - m), sc, lambda v, s: v / s))
