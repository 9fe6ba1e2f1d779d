"""Token-id files: whole texts as Simple-8b coded ids in ascending document order.

The files are Parquet tables of blocks. A block holds the ids of consecutive documents, the
documents' ids and lengths, the word offset of every lane, and where the block starts in its
shard. Shards follow each other in document order, so a reader finds any document's place in the
whole id stream from the shards' totals alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.common import read_table
from finlake.llm.simple8b import Packed, pack, unpack
from finlake.session import work_path

#: A block is closed once it holds this many ids; a document is never split over blocks.
BLOCK_IDS = 1 << 18
#: Appended to every document.
END_ID = 1
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 600_000

_BLOCK = ("shard int, block int, start long, n_ids long, doc_ids array<{id_type}>, lengths array<long>, "
          "words binary, lane_starts binary, escape_at binary, escape_ids binary")


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of space-free pieces of text, encoded on first sight.

    For vocabularies that drop white space, a text's ids are the ids of its pieces in order. Of a
    piece that is letters and then full stops or commas, both parts are encoded apart, since the
    vocabulary splits there; and the case of an ASCII first letter makes no difference.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._encode = Tokenizer.from_file(tokenizer_path).encode

    def __missing__(self, piece: str) -> bytes:
        stem = piece.rstrip(".,")
        if stem != piece and stem.isalpha() and stem.lower().isalpha():  # İ gets a combining mark
            ids = self[stem] + self[piece[len(stem):]]
        elif "A" <= piece[0] <= "Z" and piece.isalpha():
            ids = self[piece[0].lower() + piece[1:]]
        else:
            ids = np.array(self._encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[piece] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_ENCODERS: dict[str, WordIds] = {}


def _encoder(tokenizer_path: str) -> WordIds:
    """One per Python worker and vocabulary, kept from task to task."""
    if tokenizer_path not in _ENCODERS:
        _ENCODERS[tokenizer_path] = WordIds(tokenizer_path)
    return _ENCODERS[tokenizer_path]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id, text``; other columns are ignored) and write the blocks to ``path``.

    The vocabulary must drop white space. Null and empty texts have the end id only. Documents
    without an id come first; rows that repeat an id follow each other in the order of their texts.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = _BLOCK.format(id_type=id_type)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(tokenizer_path), TaskContext.get().partitionId()
        block, start, size, doc_ids, parts = 0, 0, 0, [], []

        def close() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"))
            row = [shard, block, start, packed.count, doc_ids, [len(p) // 4 for p in parts],
                   *(a.tobytes() for a in packed[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            ids_of = batch.column("doc_id")
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(ids_of.type),
                     pa.list_(pa.int64()), *[pa.binary()] * 4]
            names = [field.split()[0] for field in schema.split(", ")]
            for doc_id, text in zip(ids_of.to_pylist(), batch.column("text")):
                parts.append(encoder.text(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield close()
                    block, start, size, doc_ids, parts = block + 1, start + size, 0, [], []
        if parts:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, schema).write.parquet(path))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, int, np.ndarray]]:
    """Per block: document ids, lengths, start in the shard and all ids."""
    for batch in batches:
        for row in batch.to_pylist():
            packed = Packed(row["n_ids"], np.frombuffer(row["words"], np.uint64),
                            np.frombuffer(row["lane_starts"], np.uint32),
                            np.frombuffer(row["escape_at"], np.uint32), np.frombuffer(row["escape_ids"], np.uint64))
            yield row, np.array(row["lengths"], np.int64), unpack(packed).astype("<u4")


def _located(spark: SparkSession, path: str) -> DataFrame:
    """The blocks, with ``start`` counted from the beginning of the whole id stream."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
              .select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("shard_start")))
    # One row of two numbers per file writer, so the blocks themselves need no shuffle.
    return blocks.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("shard_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids from the files: ``doc_id, start, ids``."""
    blocks = _located(spark, path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lengths, ids in _decoded(batches):
            ends = np.cumsum(lengths)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"]), pa.array(row["start"] + ends - lengths), lists], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(split, f"doc_id {id_type}, start long, ids array<long>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers all of the document's
    ids as little-endian unsigned 32-bit integers.
    """
    blocks = _located(spark, path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, lengths, ids in _decoded(batches):
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"]), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                 pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(digest, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write ``docs`` as token files in the shared work folder and return the digests read from them."""
    path = work_path(docs.sparkSession, "llm", "tokens")
    write_token_files(docs, path, vocabulary)
    return token_digests(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as token files: ``doc_id, start, n_tokens, ids_crc32`` read back from them.

    ``vocabulary`` is a tokenizers file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    return encode_documents(read_table(spark, tables_root, "documents"),
                            vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
