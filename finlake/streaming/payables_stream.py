"""Streaming payables upsert: each landing is cleansed, reduced and upserted as it arrives.

Micro-batch ``e`` writes version ``e`` of the invoice table, made from the versions before it. A
micro-batch replayed after a restart therefore rebuilds exactly the same version, and the checkpoint
makes the stream resume at the next landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finlake.operators.keys import conform
from finlake.plans.payables import AP_DDL, reduced_landing
from finlake.sources.keyed_table import KeyedTable
from finlake.streaming.common import run_to_end, start_keyed

RAW_AP_DDL = ("invoice_id string, vendor_id string, po_number string, invoice_date string, due_date string, "
              "amount string, currency string, status string, description string, source_file string, "
              "landed_at timestamp, batch_id bigint")


def stream_ap_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                     files_per_batch: int = 1, buckets: int = 16) -> DataFrame:
    """Upsert each payables landing into the current invoice table; returns the latest version.

    A landing writes to those of the table's ``buckets`` that its invoices belong to, and seldom more than its own rows.
    """
    table = KeyedTable(spark, table_dir, AP_DDL, ["invoice_id"], buckets)
    stream = spark.readStream.schema(RAW_AP_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def upsert_batch(landing: DataFrame, epoch: int) -> None:
        # A reduced landing and the table both have one row per invoice, so no key is ambiguous.
        table.upsert(conform(reduced_landing(landing), AP_DDL), epoch, check=False)

    # A landing is reduced in as many parts as the table has buckets.
    query = start_keyed(stream.writeStream.foreachBatch(upsert_batch)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark, buckets)
    run_to_end(query)
    return table.read()
