"""Streaming audit jobs: live run state and failure alerts, as keyed streaming aggregations.

Both keep their per-key state in Spark's checkpointed state store and emit updated keys each
micro-batch; the sink writes every micro-batch to its own epoch folder (replays replace
themselves), and the latest row per key is the live table. Events may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.keys import conform
from finlake.plans.audit import FINAL_STATUSES, RUN_DDL, seconds_between
from finlake.sources.audit_log import EVENT_DDL
from finlake.streaming.common import latest_by_epoch, read_epochs, run_to_end, start_keyed, write_epoch


def run_state_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregation: the state of each run from its events so far."""
    is_final = F.col("status").isin(FINAL_STATUSES)
    final_key = F.when(is_final, F.struct(F.col("end_time"), (F.col("status") == "failed").alias("f")))
    return events.groupBy("run_id").agg(
        F.max("source_id").alias("source_id"), F.max("layer").alias("layer"),
        F.min("start_time").alias("start_time"),
        F.max_by(F.struct("status", "end_time", "rows_processed", "error_message"), final_key).alias("final"))


def shape_runs(state: DataFrame) -> DataFrame:
    return conform(state.select(
        "run_id", "source_id", "layer", F.coalesce(F.col("final.status"), F.lit("running")).alias("status"),
        "start_time", F.col("final.end_time").alias("end_time"),
        F.col("final.rows_processed").alias("rows_processed"),
        F.col("final.error_message").alias("error_message"),
        seconds_between(F.col("start_time"), F.col("final.end_time")).alias("duration_seconds")), RUN_DDL)


def stream_run_status(spark: SparkSession, events_dir: str, state_table: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Maintain one row per run from a stream of audit event files; returns the state table."""
    events = spark.readStream.schema(EVENT_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(events_dir)
    query = start_keyed(shape_runs(run_state_updates(events)).writeStream.outputMode("update")
                        .foreachBatch(lambda df, epoch: write_epoch(df, state_table, epoch))
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark)
    run_to_end(query)
    return conform(latest_by_epoch(read_epochs(spark, state_table, RUN_DDL), ["run_id"]), RUN_DDL)


ALERT_DDL = "source_id string, window_start timestamp, window_end timestamp, failures bigint"


def stream_failure_alerts(spark: SparkSession, events_dir: str, alerts_table: str, checkpoint: str,
                          min_failures: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Sources with at least ``min_failures`` distinct failed runs within one clock hour.

    The state per (source, hour) is the set of its failed run ids (small), so repeats and
    re-sent events count once; no event is dropped for lateness.
    """
    events = spark.readStream.schema(EVENT_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(events_dir)
    failed = events.filter(F.col("status") == "failed")
    per_hour = failed.groupBy("source_id", F.window("end_time", "1 hour").alias("w")).agg(
        F.collect_set("run_id").alias("runs"))
    shaped = per_hour.select("source_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             F.size("runs").cast("bigint").alias("failures"))
    query = start_keyed(shaped.writeStream.outputMode("update")
                        .foreachBatch(lambda df, epoch: write_epoch(df, alerts_table, epoch))
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark)
    run_to_end(query)
    live = latest_by_epoch(read_epochs(spark, alerts_table, ALERT_DDL), ["source_id", "window_start"])
    return conform(live.filter(F.col("failures") >= min_failures), ALERT_DDL)
