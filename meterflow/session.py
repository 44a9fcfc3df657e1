"""Session helpers: a configured SparkSession and a shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "meterflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the library assumes.

    Master and shuffle partitions are those of ``spark-submit`` or the cluster unless given here. Times are wall-clock ``TIMESTAMP_NTZ`` values, so the session time zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` when set. When it is unset, a local session gets a folder under
    its warehouse directory; on a cluster, where executors could not read that folder, this is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_meterflow_checkpoints"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the tables one run of ``job`` writes; runs never share a folder."""
    return f"{checkpoint_root(spark)}/meterflow-out/{job}/{uuid.uuid4().hex}"
