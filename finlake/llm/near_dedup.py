"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document is the set of its word shingles; documents with equal sets are one node. Every node is
posted under the rarest (coordinate, value) pairs of its signature, so many that two nodes which agree
on enough coordinates must share a posting list, however common their text is. The nodes of a list
fall into one group. Inside a group the full sets decide: blocks of nodes are compared by exact
intersection sizes, and only links that connect something new are passed on. Similar documents share
most coordinates, so they meet in a group; the exact check leaves no wrong link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.common import in_bitmap, kept, read_table, slot, slot_bitmap
from finlake.llm.components import connected_components
from finlake.llm.hashing import SubstringHash, mixed

#: Coordinates of a signature, and on how many of them similar sets agree at least. Sets with a
#: similarity of 0.8 agree on 51 on average, and on under 35 once in a million pairs.
COORDINATES = 64
LEAST_AGREEMENT = 35
#: Blocks of a group hold about this many shingles and nodes at most.
BLOCK_SHINGLES = 400_000
BLOCK_NODES = 1_000

_SEED = np.random.default_rng(11)
_FLIPS = _SEED.integers(0, 1 << 63, COORDINATES, np.uint64)
_FACTORS = _SEED.integers(0, 1 << 63, COORDINATES, np.uint64) | np.uint64(1)


class Shingler:
    """Sorted distinct 64-bit hashes of a text's word shingles, all words at once.

    A to Z count as lower case. A text with fewer words than a shingle is one shingle; a text
    without words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self._hash = SubstringHash()

    def __call__(self, text: pa.StringScalar) -> np.ndarray:
        raw = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
        edges = np.flatnonzero(np.diff(inside))
        if not len(edges):
            return np.zeros(0, np.uint64)
        lower = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
        words = self._hash(lower, edges[::2], edges[1::2])
        width = min(self.words, len(words))
        shingles = words[:len(words) - width + 1]
        for k in range(1, width):
            shingles = mixed(shingles * np.uint64(31) + words[k:len(words) - width + 1 + k])
        return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set, one per coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 4096):
        part = shingles[begin:begin + 4096, None]
        np.minimum(least, ((part ^ _FLIPS) * _FACTORS).min(0), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    total = mixed(shingles).sum(keepdims=True)
    return int(mixed(total + np.uint64(len(shingles))).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``percent`` or more.

    Shingles that occur in the same sets are one weighted column, those of a single set none, so a
    matrix product yields all intersection sizes.
    """
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.random.default_rng(5).integers(0, 1 << 63, len(sets), np.uint64)
    order = np.argsort(columns, kind="stable")
    starts = np.searchsorted(columns[order], np.arange(len(values)))
    members = np.diff(np.r_[starts, len(order)])
    patterns = np.add.reduceat(marks[owners[order]], starts)
    shared = np.flatnonzero(members > 1)
    _, example, weights = np.unique(patterns[shared], return_index=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, len(example), 2048):
        part = shared[example[begin:begin + 2048]]
        matrix = np.zeros((len(sets), len(part)), np.float32)
        for column, value in enumerate(part):
            matrix[owners[order[starts[value]:starts[value] + members[value]]], column] = 1
        common += (matrix * weights[begin:begin + 2048]) @ matrix.T
    close = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links, open_nodes = [], np.ones(len(sets), bool)
    for root in range(len(sets)):  # breadth first: one link per newly reached set
        if open_nodes[root]:
            open_nodes[root], waiting = False, [root]
            while waiting:
                node = waiting.pop()
                found = np.flatnonzero(close[node] & open_nodes)
                open_nodes[found] = False
                links += [(root, int(other)) for other in found]
                waiting += found.tolist()
    return links


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, signature``; the last two are null or empty for an empty set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler(text) for text in batch.column("text")]
            nodes = [_set_id(s) if len(s) else None for s in sets]
            values = _lists([signature(s) if len(s) else s for s in sets])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(nodes, pa.int64()), values], ["doc_id", "text_hash", "n_shingles", "node", "signature"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        sketch, f"doc_id {id_type}, text_hash long, n_shingles long, node long, signature array<long>")


def _groups(nodes: DataFrame) -> DataFrame:
    """Nodes that may have similar ones: ``node, group``.

    With all pairs in one order, the rarest first, two nodes that agree on ``LEAST_AGREEMENT`` pairs
    share one that comes before the last ``LEAST_AGREEMENT - 1`` pairs of either.
    """
    postings = (nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))
                .select("node", F.xxhash64("coordinate", "value").alias("pair")))
    # Pairs of a single node come first in the order and lead to no other node, so they can be left out.
    sizes = postings.groupBy("pair").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    ordered = (postings.join(sizes, "pair").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("size", "pair"))).alias("pairs"))
               .filter(F.size("pairs") >= LEAST_AGREEMENT))
    rarest = F.slice("pairs", F.lit(1), F.size("pairs") - (LEAST_AGREEMENT - 1))
    posted = kept(ordered.select("node", F.explode(rarest["pair"]).alias("pair")), "near-postings")
    heads = posted.groupBy("pair").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = posted.join(heads, "pair").filter("node != first")
    found = kept(connected_components(met.select(F.col("node").alias("a"), F.col("first").alias("b"))), "near-groups")
    return found.select("node", F.col("root").alias("group")).unionByName(
        found.select(F.col("root").alias("node"), F.col("root").alias("group")).distinct())


def _links(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar nodes."""
    grouped = nodes.select("node", "doc_id", "n_shingles").join(_groups(nodes), "node")
    blocks = grouped.groupBy("group").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_NODES)).cast("int").alias("blocks"))
    grouped = kept(grouped.join(blocks, "group"), "near-members")
    wanted = slot_bitmap(grouped.select(slot("doc_id").alias("slot")))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            batch = batch.filter(in_bitmap(wanted.value, batch.column("slot")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists([shingler(text) for text in batch.column("text")])], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, names, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = similar_links(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[a] for a, _ in pairs], pa.int64()),
                                               pa.array([names[b] for _, b in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            tiles = zip(*(batch.column(name).to_pylist() for name in ("group", "row", "col")))
            for key, name, shingles in zip(tiles, batch.column("node").to_pylist(), batch.column("shingles")):
                if key != tile:
                    yield links()
                    tile, names, sets = key, [], []
                names.append(name)
                sets.append(shingles.values.to_numpy().view(np.uint64))
        yield links()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = (docs.select("doc_id", "text", slot("doc_id").alias("slot"))
            .mapInArrow(shingle_sets, f"doc_id {id_type}, shingles array<long>"))
    # A repeated id may bring sets of other texts along; each node needs its own.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = (grouped.join(sets, "doc_id").filter(F.size("shingles") == F.col("n_shingles"))
             .withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("group", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col"), "node", "shingles"))
    return (tiles.repartition("group", "row", "col").sortWithinPartitions("group", "row", "col")
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its class.

    Columns: ``doc_id, text_hash`` (``xxhash64`` of the text), ``n_shingles, component_id``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; a class is everything reachable over links, named by its smallest id.
    Documents without words are alone. Rows that repeat an id belong to the classes of their texts.
    """
    sketches = kept(_sketches(docs, words), "near-sketches")
    nodes = (sketches.filter("node is not null and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")))
    roots = connected_components(_links(docs, nodes, words, percent))
    classes = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    members = classes.join(names, "root").select("node", "component_id")
    return sketches.join(members, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; same columns.

    Of rows that repeat id and text one stays. Documents without words all stay. Only rows that may
    have to go are shuffled.
    """
    keys = ["doc_id", "text_hash"]
    classes = near_duplicates(docs, words, percent).groupBy(*keys).agg(
        F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("repeats"))
    goes = F.col("component_id").isNotNull() & ~F.col("component_id").eqNullSafe(F.col("doc_id"))
    doubtful = kept(classes.select(*(F.col(k).alias(f"doubtful_{k}") for k in keys), goes.alias("goes"), "repeats")
                    .filter("goes or repeats > 1").drop("repeats"), "near-doubtful")
    bitmap = slot_bitmap(doubtful.select(slot("doubtful_doc_id", "doubtful_text_hash").alias("slot")))
    is_doubtful = F.arrow_udf(lambda slots: in_bitmap(bitmap.value, slots), "boolean").asNondeterministic()
    # The rows travel as one column, so no column of theirs clashes with the names used here.
    rows = (docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash"))
            .withColumn("in_doubt", is_doubtful(slot(*keys))))
    repeat = Window.partitionBy(*keys).orderBy("doc_id")
    settled = (rows.filter("in_doubt")
               .join(doubtful, F.col("doc_id").eqNullSafe(F.col("doubtful_doc_id")) & (F.col("text_hash") == F.col("doubtful_text_hash")), "left")
               .filter("goes is null or not goes").withColumn("copy", F.row_number().over(repeat)).filter("copy = 1"))
    return rows.filter("not in_doubt").select("document.*").unionByName(settled.select("document.*"))


def near_duplicate_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Classes of all documents on four-word shingles: ``doc_id, n_shingles, component_id, kept``."""
    found = near_duplicates(read_table(spark, tables_root, "documents"), words=4)
    return found.drop("text_hash").withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
