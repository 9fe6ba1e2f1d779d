"""Loader audit: run events collapsed into runs, and the operational reports built on them.

A run writes a ``running`` event and later one ``success`` or ``failed`` event with the same
``run_id``. Runs are rebuilt with one hash aggregation on ``run_id`` (partial aggregation
map-side), so exact repeats and any number of events per run cost no extra shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.functions.text import first_line, strip_ws
from finlake.operators.keys import conform
from finlake.plans.control import DEFAULT_NOW, active_rows
from finlake.sources.tables import read_table

RUN_DDL = ("run_id string, source_id string, layer string, status string, start_time timestamp, "
           "end_time timestamp, rows_processed bigint, error_message string, duration_seconds double")

FINAL_STATUSES = ["success", "failed"]


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 1e6


def collapse_runs(events: DataFrame) -> DataFrame:
    """One row per run with its final state.

    The final event is the latest ``end_time`` among ``success``/``failed`` events, ``failed``
    winning a tie; a run with none is ``running``. Exact repeats do not change any value.
    """
    is_final = F.col("status").isin(FINAL_STATUSES)
    final_key = F.when(is_final, F.struct(F.col("end_time"), (F.col("status") == "failed").alias("f")))
    final = F.max_by(F.struct("status", "end_time", "rows_processed", "error_message"), final_key)
    runs = events.groupBy("run_id").agg(
        F.max("source_id").alias("source_id"),
        F.max("layer").alias("layer"),
        F.min("start_time").alias("start_time"),
        final.alias("final"))
    return conform(runs.select(
        "run_id", "source_id", "layer",
        F.coalesce(F.col("final.status"), F.lit("running")).alias("status"),
        "start_time",
        F.col("final.end_time").alias("end_time"),
        F.col("final.rows_processed").alias("rows_processed"),
        F.col("final.error_message").alias("error_message"),
        seconds_between(F.col("start_time"), F.col("final.end_time")).alias("duration_seconds")),
        RUN_DDL)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Audit events collapsed into one row per run."""
    return collapse_runs(read_table(spark, root, "run_events"))


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Per source and layer: run counts by outcome, rows loaded and mean duration."""
    ok = F.col("status") == "success"
    out = runs.groupBy("source_id", "layer").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("unfinished"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).alias("rows_loaded"),
        F.max(F.when(ok, F.col("end_time"))).alias("last_success_end"),
        F.avg(F.when(F.col("status").isin(FINAL_STATUSES), F.col("duration_seconds"))).alias("mean_duration_seconds"))
    return conform(out, "source_id string, layer string, runs bigint, succeeded bigint, failed bigint, "
                        "unfinished bigint, rows_loaded bigint, last_success_end timestamp, "
                        "mean_duration_seconds double")


def source_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_runs(run_status(spark, root))


def stale_sources(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_NOW,
                  max_age_hours: int = 26) -> DataFrame:
    """Active sources whose last successful raw load is older than ``max_age_hours`` or missing."""
    as_of_lit = F.lit(as_of).cast("timestamp")
    events = read_table(spark, root, "run_events")
    last_ok = (events.filter((F.col("layer") == "bronze") & (F.col("status") == "success")
                             & (F.col("end_time") <= as_of_lit))
               .groupBy("source_id").agg(F.max("end_time").alias("last_success")))
    active = active_rows(read_table(spark, root, "file_sources")).select("source_id")
    cutoff = as_of_lit - F.expr(f"INTERVAL {int(max_age_hours)} HOURS")
    out = (active.join(last_ok, "source_id", "left")
           .filter(F.col("last_success").isNull() | (F.col("last_success") < cutoff))
           .select("source_id", "last_success",
                   (seconds_between(F.col("last_success"), as_of_lit) / 3600.0).alias("hours_since")))
    return conform(out, "source_id string, last_success timestamp, hours_since double")


def error_class(message: Column) -> Column:
    """First line of an error message up to its first ':', trimmed; 'unknown' when blank."""
    line = strip_ws(first_line(message))
    head = strip_ws(F.substring_index(line, ":", 1))
    return F.when(message.isNull() | (strip_ws(message) == ""), F.lit("unknown")).otherwise(head)


def failure_digest(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs grouped by source and error class."""
    failed = run_status(spark, root).filter(F.col("status") == "failed")
    out = (failed.withColumn("error_class", error_class(F.col("error_message")))
           .groupBy("source_id", "error_class")
           .agg(F.count_distinct("run_id").alias("failed_runs"),
                F.min("end_time").alias("first_failure"),
                F.max("end_time").alias("last_failure")))
    return conform(out, "source_id string, error_class string, failed_runs bigint, "
                        "first_failure timestamp, last_failure timestamp")


def hung_runs(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_NOW,
              max_open_hours: int = 6) -> DataFrame:
    """Runs still ``running`` that started more than ``max_open_hours`` before ``as_of``."""
    as_of_lit = F.lit(as_of).cast("timestamp")
    runs = run_status(spark, root)
    open_hours = seconds_between(F.col("start_time"), as_of_lit) / 3600.0
    out = (runs.filter((F.col("status") == "running") & (open_hours > max_open_hours))
           .select("run_id", "source_id", "layer", "start_time", open_hours.alias("hours_open")))
    return conform(out, "run_id string, source_id string, layer string, start_time timestamp, hours_open double")


def run_duration_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of finished run durations per layer.

    ``percentile_approx`` keeps a mergeable sketch per layer, so a layer holding most runs is
    still aggregated map-side; rank error is at most 1/accuracy.
    """
    runs = run_status(spark, root).filter(F.col("duration_seconds").isNotNull())
    out = runs.groupBy("layer").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy).alias("p"))
    return conform(out.select("layer", "runs", F.col("p")[0].alias("p50_seconds"),
                              F.col("p")[1].alias("p95_seconds")),
                   "layer string, runs bigint, p50_seconds double, p95_seconds double")
