"""Shared pieces of the streaming jobs: epoch-tagged sinks and running a stream to completion.

A ``foreachBatch`` sink that writes each micro-batch into its own ``epoch=<id>`` folder with
overwrite is idempotent: when a restart replays a micro-batch, the replay replaces what the
first attempt wrote. The latest row per key across epochs is then the live state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from finlake.sources.tables import exists

#: Partitions of a stream's keyed state. Each writes its own files in every micro-batch, however few rows it gets.
STATE_PARTITIONS = 4


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to ``path/epoch=<epoch_id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All epochs written by ``write_epoch`` (with an ``epoch`` column); none before the first one.

    A storage error is raised: taken for an empty table, it would make a stream lose its state.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema + ", epoch bigint")
    return spark.read.schema(schema + ", epoch bigint").parquet(path)


def latest_by_epoch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its latest epoch."""
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    return df.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r", "epoch")


def start_keyed(writer: DataStreamWriter, spark: SparkSession, state_partitions: int = STATE_PARTITIONS,
                settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start a stream that keeps state by key, in ``state_partitions``, with further session ``settings``.

    The number is fixed by a checkpoint's first run; later runs go on with that number. The session's own
    settings are as before once the stream has started.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions), **(settings or {})}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
