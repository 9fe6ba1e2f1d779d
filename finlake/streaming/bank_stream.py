"""Streaming bank feed: parse each line and pass every transaction on exactly once.

Of the lines that arrive together, each transaction keeps its first in (batch, file, line) order;
Spark's streaming deduplication then drops those of transactions seen before, however late they come.
Its state is the transaction ids alone.
Unreadable lines go to a quarantine sink from a second query over the same input.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.operators.keys import conform
from finlake.plans.bank import TXN_DDL, bad_lines, parse_bank_lines
from finlake.streaming.common import STATE_PARTITIONS, run_to_end, start_keyed

LINE_DDL = "source_file string, line_no int, payload string, landed_at timestamp, batch_id bigint"
DEDUP_DDL = TXN_DDL + ", first_batch bigint"
_ORDER = ["batch_id", "_source_file", "_line_no"]

# Python workers receive the function by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line of every transaction. The input has all lines of a transaction that arrived together."""
    batches = list(batches)
    if batches:
        lines = pa.Table.from_batches(batches).sort_by([(column, "ascending") for column in _ORDER])
        places = pa.table({"txn_id": lines["txn_id"], "place": np.arange(len(lines))})
        yield from lines.take(places.group_by("txn_id").aggregate([("place", "min")])["place_min"]).to_batches()


def stream_bank_dedupe(spark: SparkSession, lines_dir: str, out_dir: str, quarantine_dir: str,
                       checkpoint: str, files_per_batch: int = 1, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Parse a stream of landed feed lines; emit each transaction once, quarantine bad lines."""
    lines = spark.readStream.schema(LINE_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(lines_dir)
    bad = (bad_lines(lines).writeStream.format("parquet").option("path", quarantine_dir)
           .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    parsed = parse_bank_lines(lines).filter(F.col("txn_id").isNotNull())
    out_schema = parsed.schema
    deduped = (parsed.repartition(state_partitions, "txn_id").mapInArrow(_first_lines, out_schema)
               .dropDuplicates(["txn_id"]))
    good = start_keyed(deduped.writeStream.format("parquet").option("path", out_dir)
                       .option("checkpointLocation", f"{checkpoint}/transactions").trigger(availableNow=True),
                       spark, state_partitions)
    run_to_end(good)
    run_to_end(bad)
    result = spark.read.schema(out_schema).parquet(out_dir).withColumn("first_batch", F.col("batch_id"))
    return conform(result, DEDUP_DDL)
