"""Shared helpers of the corpus jobs: reading tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.session import work_path

#: A word: a maximal run of characters other than space, tab, line feed, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    """One table of a tables root."""
    return spark.read.parquet(f"{tables_root}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and do not repeat the work.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Pass rows to Python workers in batches of a few MB, so memory does not grow with the texts' length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


#: Slots of a membership bitmap, as a power of two. Its size is fixed, whatever the data; keys that
#: share a slot let a few more rows through, and callers check those exactly.
SLOT_BITS = 24


def slot(*keys: Column) -> Column:
    """The slot of a key in a membership bitmap."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << SLOT_BITS))


def slot_bitmap(slots: DataFrame, bits: int = SLOT_BITS) -> Broadcast:
    """Broadcast bitmap of the slots, below ``2 ** bits``, in the one column of ``slots``."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            at = np.sort(batch.column("slot").to_numpy())
            for part in np.split(at, np.flatnonzero(np.diff(at >> 16)) + 1) if len(at) else []:
                found.setdefault(int(part[0] >> 16), np.zeros(1 << 16, bool))[part & 0xFFFF] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array([np.packbits(b, bitorder="little").tobytes() for b in found.values()], pa.binary())],
            ["chunk", "bits"])

    bitmap = np.zeros(1 << (bits - 6), np.int64)
    rows = slots.toDF("slot").repartition(F.expr("shiftright(slot, 16)")).mapInArrow(chunks, "chunk long, bits binary")
    for row in rows.toLocalIterator():
        bitmap[row.chunk << 10:(row.chunk + 1) << 10] = np.frombuffer(row.bits, np.int64)
    return slots.sparkSession.sparkContext.broadcast(bitmap)


def slots_set(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot is set."""
    return ((bitmap[slots >> 6] >> (slots & 63)) & 1).astype(bool)


def in_bitmap(bitmap: np.ndarray, slots: pa.Array) -> pa.Array:
    """The same for an Arrow column."""
    return pa.array(slots_set(bitmap, slots.to_numpy(zero_copy_only=False)))
