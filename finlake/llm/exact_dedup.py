"""Exact duplicates by progressive refinement.

Texts are first grouped by length, then by a hash of their first characters, and only documents
whose group still has company are hashed in full. Two texts are equal when they are identical
after lower-casing A to Z. Null texts count as empty, and empty texts are equal to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from finlake.llm.common import in_bitmap, read_table, slot, slot_bitmap

#: Characters that the second refinement step looks at.
PREFIX_CHARS = 128


def _digests(texts: pa.Array) -> list[str]:
    lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.binary())
    return [hashlib.sha256(value.as_buffer()).hexdigest() for value in lowered]


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of each text's UTF-8 bytes after lower-casing A to Z."""
    return pa.array(_digests(texts), pa.string())


def _crowded(keys: DataFrame) -> DataFrame:
    """The (length, prefix hash) groups that hold two or more documents."""
    lengths = keys.groupBy("length").count().filter("count > 1").select("length")
    return keys.join(lengths, "length", "left_semi").groupBy("length", "prefix").count().filter("count > 1")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of two or more rows with equal texts: ``text_sha256, keep_id, group_size``.

    ``keep_id`` is the largest id of the group (null only when no row of it has an id). Rows that
    repeat an id count one by one. Other columns of ``docs`` are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("length"),
        F.xxhash64(F.lower(F.substring(text, 1, PREFIX_CHARS))).alias("prefix"))
    shared = slot_bitmap(_crowded(rows.select("length", "prefix")).select(slot("length", "prefix").alias("slot")))

    def hash_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(in_bitmap(shared.value, batch.column("slot")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(_digests(batch.column("text")), pa.string())],
                ["id", "text_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    hashed = (rows.select("id", "text", slot("length", "prefix").alias("slot"))
              .mapInArrow(hash_crowded, f"id {id_type}, text_sha256 string"))
    return (hashed.groupBy("text_sha256")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .filter("group_size > 1"))


def exact_duplicates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document with the row that stays for its text.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the row with the
    largest ``doc_id`` stays; when that very row is repeated, one of the repeats stays.
    """
    docs = read_table(spark, tables_root, "documents")
    groups = duplicate_groups(docs)
    repeats = Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")
    rows = (docs.select("doc_id", text_digest("text").alias("text_sha256"))
            .withColumn("repeat_no", F.row_number().over(repeats)))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & (F.col("repeat_no") == 1)).alias("kept"), "text_sha256")
