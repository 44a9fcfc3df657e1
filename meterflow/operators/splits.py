"""Time-ordered train/test splits and validation folds per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root


def chrono_split(rows: DataFrame, test_share: float = 0.2, keys=("home_id",), order: str = "ts") -> DataFrame:
    """Add ``row_no`` (1-based in time) and ``split``: the last ``ceil(test_share*n)`` rows are 'test'."""
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    n_test = F.ceil(n * F.lit(test_share))
    out = rows.withColumn("row_no", F.row_number().over(w).cast("int")).withColumn("_n", n)
    return out.withColumn(
        "split", F.when(F.col("row_no") > F.col("_n") - n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_n")


def expanding_folds(train: DataFrame, k: int = 10, keys=("home_id",), order: str = "ts") -> DataFrame:
    """Add 0-based ``position`` and ``test_fold``: with ``m = n // (k+1)``, fold ``j`` tests positions
    ``n-(k-j)*m .. n-(k-j)*m+m-1`` and trains on every earlier position (NULL: tested by no fold)."""
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = train.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn("_n", n)
    m = F.floor(F.col("_n") / (k + 1))
    first = F.col("_n") - k * m
    fold = F.when((m > 0) & (F.col("position") >= first), F.floor((F.col("position") - first) / m))
    return out.withColumn("test_fold", fold.cast("int")).drop("_n")


def global_index(rows: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Add ``_idx``: the 0-based position of each row in ``order`` across the whole table.

    Distributed: rows are range-partitioned on ``order``, numbered within their partition, and shifted
    by the row counts of the partitions before them (a table with one row per partition).
    """
    spark = rows.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # Written once: numbers and counts below must see the same partitions.
    ranged = rows.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    return local.join(F.broadcast(offsets), "_pid").withColumn("_idx", F.col("_off") + F.col("_local")).drop(
        "_pid", "_local", "_off")


def shuffled_folds(rows: DataFrame, k: int = 10, seed: int = 42, keys=("home_id", "ts")) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: rows ordered by a hash of the seed and their key, dealt round-robin.

    Depends only on the seed and each row's key, so reruns and repartitioning give the same folds,
    and fold sizes differ by at most one. The ordering is a distributed global index, not a single task.
    The offsets table has one row per partition, so broadcasting it is bounded by the partition count.
    """
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in keys]))
    indexed = global_index(keyed, [F.col("_h"), *[F.col(c) for c in keys]])
    return indexed.withColumn("fold", (F.col("_idx") % k).cast("int")).drop("_h", "_idx")
