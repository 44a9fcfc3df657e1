"""Streaming ingest of meter deliveries into the cleaned, append-only readings table.

Each micro-batch is cleaned on its own (lowest ``reading_id`` per ``(home_id, ts)`` within the
batch, a map-side-combined hash aggregate) and appended to the cleaned table partitioned by home.
A key seen again later with a lower ``reading_id`` is appended too, and the table's reader keeps
the lowest ``reading_id`` per key, so the append acts as an upsert. Progress lives in the stream's
checkpoint; a batch replayed after a failure appends rows identical to ones already stored, which
the reader collapses, so a restart neither loses nor double-counts a reading.

No state store and no watermark are needed: late readings (of any lateness) are never dropped,
and the cleaning rule is order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterflow.sources.meters import clean_readings, read_clean_table, write_clean_table
from meterflow.sources.schemas import TABLES


def meter_delivery_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw meter deliveries arriving as parquet files in ``source_dir``, under the declared schema."""
    return (
        spark.readStream.schema(TABLES["meter_readings"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def start_meter_ingest(raw_stream: DataFrame, clean_path: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest of ``raw_stream`` into the cleaned table at ``clean_path``.

    ``available_now`` consumes what is there in several micro-batches and stops; otherwise the
    stream runs on ``processing_time`` triggers until stopped.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_clean_table(clean_readings(batch), clean_path, mode="append")

    writer = raw_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.queryName("meter_ingest").start()


def cleaned_stream_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """The cleaned table as readers see it: one row per ``(home_id, ts)``, lowest ``reading_id``."""
    return read_clean_table(spark, clean_path)
