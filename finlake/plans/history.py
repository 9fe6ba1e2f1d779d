"""Ledger history table jobs: load history, time travel, change feed, retention and layout.

The raw ledger (``gl_entries``) is the history table: each ``batch_id`` is one load and every
landed row version is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.history import diff_versions, expire_versions, state_as_of
from finlake.operators.keys import conform
from finlake.operators.layout import compact, zorder
from finlake.plans.ledger import GL_COLUMNS, GL_DDL, LINE_KEY, LINE_VERSION_ORDER
from finlake.session import work_path
from finlake.sources.tables import read_table

UTC = dt.timezone.utc
DIFF_COLUMNS = ["account_code", "cost_center", "amount", "currency", "posting_date", "description", "entity_code"]


def gl_load_history(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The ``limit`` most recent loads of the ledger: time, files, rows and accounts, newest first."""
    gl = read_table(spark, root, "gl_entries")
    loads = gl.groupBy(F.col("batch_id").alias("load_id")).agg(
        F.max("landed_at").alias("loaded_at"),
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("account_code").alias("accounts"))
    return conform(loads.orderBy(F.col("load_id").desc()).limit(limit),
                   "load_id bigint, loaded_at timestamp, files bigint, rows bigint, accounts bigint")


def ledger_as_of(gl: DataFrame, version: int | None = None, as_of=None) -> DataFrame:
    return state_as_of(gl, LINE_KEY, LINE_VERSION_ORDER, version_col="batch_id", version=version,
                       time_col="landed_at", as_of=as_of)


def gl_as_of_batch(spark: SparkSession, root: str, version: int = 60) -> DataFrame:
    """The ledger's current lines as they stood after load ``version``."""
    return conform(ledger_as_of(read_table(spark, root, "gl_entries"), version=version), GL_DDL)


def gl_as_of_time(spark: SparkSession, root: str,
                  as_of: dt.datetime = dt.datetime(2024, 2, 15, 12, tzinfo=UTC)) -> DataFrame:
    """The ledger's current lines as they stood at instant ``as_of``."""
    return conform(ledger_as_of(read_table(spark, root, "gl_entries"), as_of=as_of), GL_DDL)


def gl_version_diff(spark: SparkSession, root: str, from_version: int = 59, to_version: int = 60) -> DataFrame:
    """Journal lines added, removed or changed between two loads of the ledger."""
    gl = read_table(spark, root, "gl_entries").filter(F.col("batch_id") <= max(from_version, to_version))
    out = diff_versions(gl, LINE_KEY, LINE_VERSION_ORDER, "batch_id", from_version, to_version, DIFF_COLUMNS, "amount")
    return conform(out, "journal_id string, line_no int, change string, old_amount decimal(18,2), "
                        "new_amount decimal(18,2)")


def expire_gl_history(spark: SparkSession, root: str,
                      now: dt.datetime = dt.datetime(2024, 3, 31, tzinfo=UTC), retain_hours: int = 168,
                      out_path: str | None = None) -> DataFrame:
    """Drop ledger row versions superseded before ``now - retain_hours``; write the kept rows."""
    cutoff = now - dt.timedelta(hours=retain_hours)
    kept = expire_versions(read_table(spark, root, "gl_entries"), LINE_KEY, "landed_at", cutoff)
    out_path = out_path or work_path(spark, "history", "gl_expired")
    conform(kept, GL_DDL).write.mode("overwrite").parquet(out_path)
    return spark.read.schema(GL_DDL).parquet(out_path)


def compact_gl(spark: SparkSession, root: str, out_path: str | None = None,
               max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite the ledger history as one file per load (more only above ``max_rows_per_file``)."""
    out_path = out_path or work_path(spark, "history", "gl_compacted")
    compact(read_table(spark, root, "gl_entries").select(*GL_COLUMNS), out_path, "batch_id", max_rows_per_file)
    return spark.read.schema(GL_DDL).parquet(out_path).select(*GL_COLUMNS)


def zorder_gl(spark: SparkSession, root: str, out_path: str | None = None, files: int = 64) -> DataFrame:
    """Cluster the ledger on account and posting date so filters on either column skip files."""
    out_path = out_path or work_path(spark, "history", "gl_zorder")
    zorder(read_table(spark, root, "gl_entries").select(*GL_COLUMNS), out_path,
           ["account_code", "posting_date"], files=files)
    return spark.read.parquet(out_path).select(*GL_COLUMNS)
