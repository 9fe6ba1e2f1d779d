"""Spark session defaults and the shared work folder.

Jobs that write tables (raw loads, silver tables, quality results, copies) write below the
folder named by ``spark.checkpoint.dir``. On a cluster that setting names shared storage, so
written tables and checkpoints survive the loss of any executor. The library never invents a
machine-local folder: if the setting is missing it raises.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "finlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_job_conf(spark)
    return spark


def ensure_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings every job depends on: UTC timestamps and dynamic overwrite."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh folder path below the checkpoint root for a job's written tables."""
    leaf = "/".join(p.strip("/") for p in parts if p)
    base = f"{checkpoint_root(spark)}/finlake/{leaf}" if leaf else f"{checkpoint_root(spark)}/finlake"
    return f"{base}-{uuid.uuid4().hex[:12]}" if unique else base
