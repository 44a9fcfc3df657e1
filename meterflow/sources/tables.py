"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` (``<data_dir>/<name>.parquet``) under its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
