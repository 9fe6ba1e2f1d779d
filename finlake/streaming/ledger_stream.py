"""Streaming ledger jobs: new-file pickup and event-time daily totals with a lateness allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.sources.tables import exists, pin_utc
from finlake.streaming.common import STATE_PARTITIONS, run_to_end, start_keyed

TOTALS_DDL = "entity_code string, posting_date date, lines bigint, amount_total decimal(28,2)"


def ingest_new_files(spark: SparkSession, landing_dir: str, schema: str, sink_dir: str, checkpoint: str,
                     file_format: str = "parquet") -> DataFrame:
    """Load every file that appears in ``landing_dir`` exactly once, by file name.

    Spark's file source keeps the names it has seen in the checkpoint, so a file dropped again
    under the same name is not read again and a restart resumes where the last run stopped.
    ``maxFileAge`` is set far out so that no name is ever forgotten. Returns the sink's rows.
    """
    stream = (spark.readStream.format(file_format).schema(schema)
              .option("maxFileAge", "36500d").load(landing_dir))
    query = (stream.writeStream.format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema(schema).parquet(sink_dir)


def daily_totals(lines: DataFrame, allowed_lateness: str = "7 days") -> DataFrame:
    """Line count and amount per entity and posting day of a stream of ledger lines.

    Event time is ``posting_date``; lines without one are left out. A line is dropped when its day
    had ended by the largest posting date of earlier micro-batches minus ``allowed_lateness``.
    """
    return (lines.filter("posting_date IS NOT NULL")
            .withColumn("posted", F.col("posting_date").cast("timestamp"))
            .withWatermark("posted", allowed_lateness)
            .groupBy(F.window("posted", "1 day").alias("day"), "entity_code")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).alias("amount_total"))
            .select("entity_code", F.to_date("day.start").alias("posting_date"), "lines", "amount_total"))


def stream_daily_totals(spark: SparkSession, landing_dir: str, schema: str, final_dir: str, checkpoint: str,
                        files_per_batch: int = 1, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Add newly landed ledger files to the daily totals; returns the totals of all days so far.

    A day's totals are written to ``final_dir`` once, when no line can change them any more. Days
    still open are read from the state that the stream keeps in its checkpoint.
    """
    pin_utc(spark)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    # With several stateful steps allowed, Spark drops late rows by the watermark of one micro-batch
    # earlier. This stream has one such step and needs the current watermark.
    query = start_keyed(daily_totals(lines).writeStream.format("parquet").option("path", final_dir)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark, state_partitions,
                        {"spark.sql.streaming.statefulOperator.allowMultiple": "false"})
    run_to_end(query)
    final = spark.read.schema(TOTALS_DDL).parquet(final_dir)
    if not exists(spark, f"{checkpoint}/state"):
        return final
    still_open = spark.read.format("statestore").load(checkpoint).select(
        "key.entity_code", F.to_date("key.window.start").alias("posting_date"),
        F.col("value.count").alias("lines"), F.col("value.sum").alias("amount_total"))
    return final.unionByName(still_open)
