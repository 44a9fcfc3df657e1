"""Ingest of raw meter deliveries: one cleaned reading per home and timestamp, plus a quarantine.

Cleaning rule: for each ``(home_id, ts)`` the raw row with the lowest ``reading_id`` is kept,
whatever its values. NaN counts as NULL in every measure. The load column is ``use_kw`` or, for
meters with the other layout, ``usage_kw``; generation likewise ``gen_kw`` or ``generation_kw``.

The cleaned table on disk is append-only and partitioned by home. Its reader resolves every
``(home_id, ts)`` to the lowest ``reading_id`` again, so merging new deliveries only appends rows, and a
replayed append (for example by a restarted stream) cannot change what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import nan_to_null
from meterflow.session import checkpoint_root

CLEAN_COLUMNS = [
    "home_id", "ts", "reading_id", "load_kw", "gen_kw", "grid_kw", "dryer_kw", "washer_kw",
    "house_overall_kw", "phase_a_kw", "phase_b_kw",
]
CLEAN_MEASURES = CLEAN_COLUMNS[3:]
QUARANTINE_COLUMNS = ["reading_id", "home_id", "ts", "reason", "kept_reading_id"]


def unify_layout(raw: DataFrame) -> DataFrame:
    """Raw rows in the cleaned layout: NaN as NULL, one load and one generation column."""
    return raw.select(
        "home_id",
        "ts",
        "reading_id",
        F.coalesce(nan_to_null("use_kw"), nan_to_null("usage_kw")).alias("load_kw"),
        F.coalesce(nan_to_null("gen_kw"), nan_to_null("generation_kw")).alias("gen_kw"),
        *[nan_to_null(c).alias(c) for c in CLEAN_MEASURES[2:]],
    )


def keep_lowest_reading(unified: DataFrame) -> DataFrame:
    """Per ``(home_id, ts)`` the row with the lowest ``reading_id``.

    ``min_by`` over fixed-width values is a plain hash aggregate with a map-side partial step, so
    repeated deliveries collapse before the shuffle. Rows sharing a ``reading_id`` are copies, so the
    values taken together form one whole, real row.
    """
    return unified.groupBy("home_id", "ts").agg(
        F.min("reading_id").alias("reading_id"),
        *[F.min_by(c, "reading_id").alias(c) for c in CLEAN_MEASURES],
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """One cleaned reading per ``(home_id, ts)`` of raw ``meter_readings`` rows."""
    return keep_lowest_reading(unify_layout(raw))


def valid_loads(clean: DataFrame) -> DataFrame:
    """Cleaned readings that carry a load (``load_kw`` not NULL)."""
    return clean.where(F.col("load_kw").isNotNull())


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with the reason and the ``reading_id`` that was kept.

    For each ``reading_id`` its first copy is 'superseded' when another, lower ``reading_id`` won
    its ``(home_id, ts)``; every further copy is a 'repeat'. Raw rows = cleaned rows + quarantine rows.

    One shuffle on ``(home_id, ts)`` serves both the copy count and the winner: the later grouping
    and window are on supersets of those keys and reuse the partitioning.
    """
    copies = (
        raw.select("reading_id", "home_id", "ts")
        .repartition("home_id", "ts")
        .groupBy("home_id", "ts", "reading_id")
        .agg(F.count("*").alias("copies"))
    )
    winner = Window.partitionBy("home_id", "ts")
    flagged = copies.withColumn("kept_reading_id", F.min("reading_id").over(winner))
    rows = flagged.select(
        "reading_id", "home_id", "ts", "kept_reading_id",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no"),
    )
    reason = (
        F.when(F.col("copy_no") > 1, F.lit("repeat"))
        .when(F.col("reading_id") != F.col("kept_reading_id"), F.lit("superseded"))
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_clean_table(clean: DataFrame, path: str, mode: str = "append") -> None:
    """Write cleaned readings partitioned by home.

    Range partitioning on ``(home_id, ts)`` keeps few homes per task (few files per home) while a
    home with many readings is still split across several tasks.
    """
    (
        clean.repartitionByRange("home_id", "ts")
        .sortWithinPartitions("home_id", "ts")
        .write.mode(mode)
        .partitionBy("home_id")
        .parquet(path)
    )


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table, resolving appended rows to the lowest ``reading_id`` per key."""
    stored = spark.read.parquet(path)
    return keep_lowest_reading(stored.select(*CLEAN_COLUMNS)).select(*CLEAN_COLUMNS)


def merge_deliveries(spark: SparkSession, clean_path: str, quarantine_path: str, new_raw: DataFrame) -> None:
    """Merge a new delivery of raw rows into a stored cleaned table and its quarantine.

    New keys are appended; a lower ``reading_id`` for a kept key is appended too and wins at read
    time, and the row it replaces is written to the quarantine as 'superseded'. New rows that lose
    to a stored row are quarantined as 'superseded' or 'repeat'. Only touched homes are read.
    """
    checkpoint_root(spark)
    unified = unify_layout(new_raw)
    touched = unified.select("home_id").distinct()
    stored = read_clean_table(spark, clean_path).join(touched, "home_id", "left_semi")
    both = stored.withColumn("_stored", F.lit(True)).unionByName(unified.withColumn("_stored", F.lit(False)))
    rank = Window.partitionBy("home_id", "ts").orderBy("reading_id", F.col("_stored").desc())
    ranked = (
        both.withColumn("_n", F.row_number().over(rank))
        .withColumn("kept_reading_id", F.min("reading_id").over(Window.partitionBy("home_id", "ts")))
        .checkpoint()  # the table read above changes below
    )
    winners = ranked.where((F.col("_n") == 1) & ~F.col("_stored")).select(*CLEAN_COLUMNS)
    losers = ranked.where(F.col("_n") > 1)
    copy_rank = Window.partitionBy("home_id", "ts", "reading_id").orderBy(F.col("_stored").desc())
    dropped = (
        losers.withColumn("_c", F.row_number().over(copy_rank))
        .withColumn(
            "reason",
            F.when((F.col("_c") == 1) & (F.col("reading_id") != F.col("kept_reading_id")), "superseded")
            .otherwise("repeat"),
        )
        .where(~(F.col("_stored") & (F.col("reading_id") == F.col("kept_reading_id"))))
        .select(*QUARANTINE_COLUMNS)
    )
    write_clean_table(winners, clean_path, mode="append")
    dropped.write.mode("append").parquet(quarantine_path)
