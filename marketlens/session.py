"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every marketlens job relies on. Time zone: all dates are UTC dates. File cleanup: a job of
# many steps holds the shuffled rows of one step on disk at a time, not those of all.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "marketlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass the cluster's master and leave ``shuffle_partitions`` unset so
    AQE sizes the shuffles; local runs use one partition per core.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the runtime settings that change results (UTC dates) or the disk that long jobs need, on any session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    free_finished_shuffles(spark)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffled rows as soon as the query that needed them has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark.conf.set(key, SESSION_SETTINGS[key])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, never to a
    machine-local temporary folder. Without that setting the work goes below the
    session's warehouse folder, the cluster's shared table location.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marketlens_work"
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    path = f"{shared_dir(spark)}/marketlens-{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has the shared folder configured."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written below the shared folder and read back, for steps that many later ones start from.

    Unlike a checkpoint or cached rows, which keep every partition of their last shuffle, a small
    table comes back as a few files, so that later steps need few tasks.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
