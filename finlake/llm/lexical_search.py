"""Ranked lexical search: the best documents for each query text, exactly.

A document is a sparse vector of term values, a query one of term weights, and a score their inner
product in whole numbers. Each task arranges its documents in ball trees. No document of a ball can
score above the query's product with the ball's centre plus the query's length times the ball's
radius, nor above its product with the highest value that each term has in the ball. The first bound
is the tighter one among near copies, the second among documents with little in common. The search
takes the most promising balls first and stops once none can beat the results it has. The bounds are
rounded up; the scores at the leaves are exact.

Documents are reduced to the terms of the queries, which come in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.common import kept, read_table
from finlake.llm.decontamination import item_blocks

#: Documents that each query returns.
TOP = 20
#: Characters of the queries that are searched at once. More take another pass over the texts.
QUERY_CHARS = 1_000_000
#: Documents of a leaf, at most.
LEAF_DOCS = 64
#: Term values of a tree, about; bounds what a task holds at once.
TREE_VALUES = 2_000_000

#: ASCII characters other than letters and digits end a term; A-Z become a-z.
_LEVELLED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order, in UTF-8."""
    return (text or "").encode().translate(_LEVELLED).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_values(counts: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What each term counts for in a document of ``length`` terms: more with each repeat, but ever less so."""
    norm = 75 + 25 * length * documents // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


class Vectors(NamedTuple):
    """Sparse rows: row ``i`` has ``term`` and ``value`` from ``start[i]`` to ``start[i + 1]``, never none."""

    start: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.start)[rows]
        start = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(start[-1]) + np.repeat(self.start[rows] - start[:-1], sizes)
        return Vectors(start, self.term[at], self.value[at])

    def product(self, dense: np.ndarray) -> np.ndarray:
        """Each row's inner product with one dense vector."""
        return np.add.reduceat(self.value * dense[self.term], self.start[:-1])


class Ball(NamedTuple):
    """Documents around a centre: a leaf has their ``rows`` and ``values``, any other ball two ``parts``.

    ``terms`` are those that any of its documents has, ``centre`` and ``highest`` their mean scaled
    value and their highest value.
    """

    terms: np.ndarray
    centre: np.ndarray
    radius: float
    highest: np.ndarray
    parts: tuple[Ball, ...]
    rows: np.ndarray
    values: Vectors | None


def ball_tree(values: Vectors, scale: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Tree over the rows of ``values``; distances are between values times the ``scale`` of their term."""
    rows = np.arange(len(values.start) - 1) if rows is None else rows
    own = values.take(rows)
    points = own._replace(value=own.value * scale[own.term])
    centre = np.bincount(own.term, points.value, len(scale)) / len(rows)
    highest = np.zeros(len(scale), np.int64)
    np.maximum.at(highest, own.term, own.value)
    squares = np.add.reduceat(points.value ** 2, own.start[:-1])
    distance = squares - 2 * points.product(centre) + centre @ centre
    # The differences lose digits where documents are close to the centre.
    radius = math.sqrt(max(0.0, distance.max()) + 1e-9 * (squares.max() + centre @ centre))
    used = np.flatnonzero(highest)
    ball = Ball(used, centre[used], radius, highest[used], (), rows, own)
    if len(rows) <= LEAF_DOCS:
        return ball

    def from_row(i: int) -> np.ndarray:
        pole = np.zeros(len(scale))
        pole[own.term[own.start[i]:own.start[i + 1]]] = points.value[own.start[i]:own.start[i + 1]]
        return squares - 2 * points.product(pole) + squares[i]

    # Split between the document farthest from the centre and the one farthest from that.
    first = from_row(int(distance.argmax()))
    nearer = first - from_row(int(first.argmax()))
    order = np.argsort(nearer, kind="stable")
    cut = int(np.searchsorted(nearer[order], 0))
    if min(cut, len(rows) - cut) < len(rows) / 32:  # halves keep the tree shallow, also over equal documents
        cut = len(rows) // 2
    return ball._replace(parts=tuple(ball_tree(values, scale, rows[part]) for part in (order[:cut], order[cut:])), values=None)


class Query(NamedTuple):
    """A query's terms, how often it has each, and their weights."""

    item_id: int
    term: np.ndarray
    times: np.ndarray
    weight: np.ndarray


class Best:
    """The ``top`` best (score, document) pairs so far; of equal scores the smaller id is better, null the worst."""

    def __init__(self, top: int):
        self.top, self.heap = top, []

    def least(self) -> int:
        """Score below which nothing gets in any more."""
        return self.heap[0][0] if len(self.heap) == self.top else 1

    def add(self, score: int, doc_id: int | None) -> None:
        entry = (score, doc_id is not None, -(doc_id or 0))
        if len(self.heap) < self.top:
            heapq.heappush(self.heap, entry)
        else:
            heapq.heappushpop(self.heap, entry)

    def pairs(self) -> Iterator[tuple[int, int | None]]:
        return ((score, -minus if known else None) for score, known, minus in self.heap)


def search(tree: Ball, ids: list[int | None], query: Query, scale: np.ndarray, best: Best) -> int:
    """Add the tree's best documents for ``query`` to ``best``; returns the number of leaves it had to score.

    ``scale`` has the square roots of the term weights. With both sides scaled by them, the products
    are as without, and rare terms set documents apart.
    """
    scaled = query.times * scale[query.term]
    size = math.sqrt(scaled @ scaled)
    dense, whole = np.zeros(len(scale)), np.zeros(len(scale), np.int64)
    dense[query.term], whole[query.term] = scaled, query.times * query.weight

    def bound(ball: Ball) -> float:
        around = (float(dense[ball.terms] @ ball.centre) + size * ball.radius) * (1 + 1e-9) + 1
        return min(around, int(whole[ball.terms] @ ball.highest))

    waiting, made, leaves = [(-bound(tree), 0, tree)], 0, 0
    while waiting and -waiting[0][0] >= best.least():
        ball = heapq.heappop(waiting)[2]
        for part in ball.parts:
            made += 1
            if (most := bound(part)) >= best.least():
                heapq.heappush(waiting, (-most, made, part))
        if ball.values:
            leaves += 1
            scores = ball.values.product(whole)
            for i in np.flatnonzero(scores >= best.least()).tolist():
                best.add(int(scores[i]), ids[ball.rows[i]])
    return leaves


def _term_counts(docs: DataFrame, numbers: Broadcast) -> DataFrame:
    """``doc_id, length, term, times`` of all documents with a term; ``term`` has the queries' terms only."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            lengths, term, times = [], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                found = {known[word]: n for word, n in Counter(words).items() if word in known}
                lengths.append(len(words))
                term.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(term, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "length", "term", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(counted, "doc_id long, length long, term array<int>, times array<long>").filter("length > 0")


def _search_block(docs: DataFrame, block: list[tuple[int, str]], top: int) -> DataFrame:
    """The best documents of every task for each query of the block."""
    spark = docs.sparkSession
    counts = {item_id: Counter(terms(text)) for item_id, text in block}
    numbers = {word: i for i, word in enumerate(sorted(set().union(*counts.values())))}
    found = kept(_term_counts(docs, spark.sparkContext.broadcast(numbers)), "search-terms")
    documents, all_terms = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in found.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weights = np.array([term_weight(documents, int(n)) for n in holding], np.int64)
    queries = []
    for item_id, words in counts.items():
        term = np.array([numbers[word] for word in words], np.int64)
        queries.append(Query(item_id, term, np.array(list(words.values()), np.int64), weights[term]))
    shared = spark.sparkContext.broadcast((queries, np.sqrt(weights)))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, scale = shared.value
        results = [Best(top) for _ in queries]
        for batch in batches:
            for part in _parts(batch):
                sizes = np.asarray(part.column("term").value_lengths())
                lengths = np.repeat(np.asarray(part.column("length")), sizes)
                start = np.concatenate([[0], np.cumsum(sizes)])
                term = np.asarray(part.column("term").flatten())
                values = Vectors(start, term, term_values(np.asarray(part.column("times").flatten()), lengths, documents, all_terms))
                tree = ball_tree(values, scale)
                ids = part.column("doc_id").to_pylist()
                for query, best in zip(queries, results):
                    search(tree, ids, query, scale, best)
        rows = [(query.item_id, doc_id, score) for query, best in zip(queries, results) for score, doc_id in best.pairs()]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    return found.filter("size(term) > 0").mapInArrow(searched, "item_id long, doc_id long, score long")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about TREE_VALUES term values."""
    ends = np.cumsum(np.asarray(batch.column("term").value_lengths()))
    cuts = np.flatnonzero(np.diff(ends // TREE_VALUES)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(ends)]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents (``doc_id, text``) for each query (``item_id, text``).

    Only documents that share a weighty term with the query count. Equal scores rank by ascending
    ``doc_id``, null ids last. Rows that repeat are ranked each; queries without an id or a term have no
    result, and a query id with several texts has results for their joined terms. Other columns of
    either table are ignored.
    """
    texts = queries.dropna(subset=["item_id", "text"]).groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    results = None
    for block in item_blocks(texts, QUERY_CHARS):
        found = _search_block(docs, block, top)
        results = found if results is None else results.unionByName(found)
    # Written first, so that the ranking's map side sees many tasks' results at once and cuts them to size.
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = kept(results, "search-results").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_root: str) -> DataFrame:
    """The documents nearest to each benchmark item: ``item_id, rank, doc_id, score``."""
    return rank_documents(read_table(spark, tables_root, "documents"), read_table(spark, tables_root, "benchmark"))
