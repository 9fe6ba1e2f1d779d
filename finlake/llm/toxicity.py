"""Toxic passages by maximum-scoring segment search over word log-odds.

Words get log-odds of toxic against clean documents, smoothed by a Dirichlet prior in proportion to
their use in all training documents. Only words whose log-odds stand out from their standard error
enter the lexicon; all others cost a small constant. A word without an entry goes by its beginning,
which covers inflected and compound forms. One linear scan per text then finds every
maximal scoring segment, that is, every passage denser in toxic words than the text around it. A word
scores once per segment, and anew in the next one. A segment's score counts only as far as it exceeds what the best segment of a clean text of that
length reaches by chance (extreme-value statistics), and a logistic curve turns the sum of these
excesses into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import kept, read_table

#: Labelled documents that the model is fitted on, at most; a hash of the id picks them.
TRAINING_DOCS = 20_000
#: Weight of the prior as a share of the training documents.
PRIOR_SHARE = 0.1
#: Standard errors by which a word's log-odds must differ from zero.
LEAST_Z = 3.0
#: And the least log-odds; below it, a word only tells a topic or language from another.
LEAST_ODDS = 1.0
#: Share of toxic words assumed within a toxic passage; fixes what any other word costs.
PASSAGE_SHARE = 0.25

#: Lengths of word beginnings with an entry of their own, longest first.
BEGINNINGS = (5, 4)

_WORDS = re.compile(r"[^\W\d_]+")


def _terms(text: str) -> set[str]:
    """The distinct words of a text and their beginnings, these marked by a trailing star."""
    words = set(_WORDS.findall(text.lower()))
    return words.union(*({word[:n] + "*" for word in words if len(word) > n} for n in BEGINNINGS))


class Segment(NamedTuple):
    """Words ``first`` to ``last`` (inclusive) of a text and their summed log-odds."""

    first: int
    last: int
    score: float


def maximal_segments(hits: list[tuple[int, float]], cost: float, words: list[str] | None = None) -> list[Segment]:
    """All maximal scoring segments.

    ``hits`` has the position and log-odds of lexicon words in order; each word between them costs
    ``cost``. With the text's ``words``, one that repeats within a segment costs as much. Segments are
    disjoint, in order, and neither begin nor end with a loss.

    A segment ends at its highest sum, which is certain once the sum is used up. The scan goes on
    right behind that end. What it reads twice is bounded by the segment's score, so time is linear.
    """
    found, begin = [], 0
    while begin < len(hits):
        if hits[begin][1] <= 0:
            begin += 1
            continue
        first = hits[begin][0]
        total, best, last, previous, seen = 0.0, 0.0, begin, first - 1, set()
        for k in range(begin, len(hits)):
            at, value = hits[k]
            total -= cost * (at - previous - 1)
            if k > begin and total <= 0:
                break
            previous = at
            if words is not None:
                if words[at] in seen:
                    value = -cost
                seen.add(words[at])
            total += value
            if total > best:
                best, last = total, k
            elif total <= 0:
                break
        found.append(Segment(first, hits[last][0], best))
        begin = last + 1
    return found


class ToxicityModel(NamedTuple):
    """Lexicon, cost of other words, extreme-value rate and scale, and the logistic curve."""

    lexicon: dict[str, float]
    cost: float
    rate: float
    scale: float
    slope: float
    offset: float

    def passages(self, text: str | None) -> tuple[float, list[Segment]]:
        """Evidence against a text, and its segments that exceed chance."""
        words = _WORDS.findall((text or "").lower())
        known = {word: value for word in set(words) if (value := self.log_odds(word)) is not None}
        if max(known.values(), default=0.0) <= 0:
            return 0.0, []
        hits = [(i, known[word]) for i, word in enumerate(words) if word in known]
        chance = math.log(max(1.0, self.scale * len(words)))
        segments = [s for s in maximal_segments(hits, self.cost, words) if self.rate * s.score > chance]
        # A passage with the same lexicon words is no new evidence, else repeated lines would add up.
        evidence: dict[frozenset[str], float] = {}
        for s in segments:
            key = frozenset(known.keys() & words[s.first:s.last + 1])
            evidence[key] = max(evidence.get(key, 0.0), self.rate * s.score - chance)
        return sum(evidence.values()), segments

    def log_odds(self, word: str) -> float | None:
        """Those of the word, else of its longest beginning in the lexicon."""
        for term in (word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)):
            if term in self.lexicon:
                return self.lexicon[term]
        return None

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(evidence) + self.offset))))


def _lexicon(counts: list, documents: dict[int, int]) -> tuple[dict[str, float], dict[str, float]]:
    """Log-odds of the words that stand out, and their share of clean documents."""
    every = sum(documents.values())
    weight = PRIOR_SHARE * every
    lexicon, clean = {}, {}
    for word, toxic, other in counts:
        prior = weight * (toxic + other) / every
        a, b = toxic + prior, other + prior
        odds = math.log(a / (documents[1] + weight - a + 1)) - math.log(b / (documents[0] + weight - b + 1))
        if abs(odds) >= max(LEAST_ODDS, LEAST_Z * math.sqrt(1 / a + 1 / b)):
            lexicon[word], clean[word] = odds, b / (documents[0] + weight)
    return lexicon, clean


def _chance_rate(lexicon: dict[str, float], clean: dict[str, float], cost: float, length: float) -> float:
    """The positive root of sum(p * exp(rate * score)) = 1 over the words of clean texts."""
    scores = np.array([*lexicon.values(), -cost])
    shares = np.array([*clean.values(), 0.0]) / max(length, 1.0)
    shares[-1] = max(0.0, 1 - shares.sum())
    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if shares @ np.exp(middle * scores) < 1 else (low, middle)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression on one variable."""
    design, beta = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 1e-2 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on documents (``doc_id, text``) with a label (``doc_id, toxic``).

    Rows without an id, text or label are left out; of repeated labels the larger counts. Without
    labels of both classes every text scores zero.
    """
    labels = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    share = min(1.0, training_docs / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The ids are few whatever the corpus, so the texts are filtered where they are read.
    sample = kept(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                counts.update((word, toxic) for word in {"", *_terms(text.as_py())})
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in counts]), pa.array([t for _, t in counts], pa.int32()),
                 pa.array(counts.values(), pa.int64())], ["word", "toxic", "n"])

    counted = (sample.select("text", "toxic").mapInArrow(count_words, "word string, toxic int, n long")
               .groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                    F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean")))
    # A word that stands out has been in a few documents at least; the empty word counts them all.
    counts = {row.word: (row.toxic, row.clean) for row in
              counted.filter("toxic >= 3 or word = ''").toLocalIterator()}
    toxic, clean = counts.pop("", (0, 0))
    cost = -math.log(1 - PASSAGE_SHARE)
    if not toxic or not clean:
        return ToxicityModel({}, cost, 1.0, 1.0, 1.0, -30.0)
    lexicon, shares = _lexicon([(w, *n) for w, n in sorted(counts.items())], {1: toxic, 0: clean})
    length = sample.agg(F.avg(F.length("text") / 6)).first()[0]
    model = ToxicityModel(lexicon, cost, _chance_rate(lexicon, shares, cost, length), 0.1, 1.0, 0.0)
    scored = sample.select("toxic", evidence_column(model, F.col("text")).alias("x")).toPandas()
    slope, offset = _logistic(np.log1p(scored["x"].to_numpy(float)), scored["toxic"].to_numpy(float))
    return model._replace(slope=slope, offset=offset)


def evidence_column(model: ToxicityModel, text: Column) -> Column:
    """The summed excess of a text's toxic segments."""
    return F.arrow_udf(lambda texts: pa.array([model.passages(t.as_py())[0] for t in texts], pa.float64()),
                       "double").asNondeterministic()(text)


def toxicity_column(model: ToxicityModel, text: Column) -> Column:
    """Struct of a text's toxic probability (``score``) and ``passages`` (first and last word, log-odds)."""

    def score(texts: pa.Array) -> pa.Array:
        rows = [model.passages(text.as_py()) for text in texts]
        return pa.array([{"score": model.probability(x), "passages": [s._asdict() for s in found]} for x, found in rows],
                        pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
                            [("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])))]))

    return F.arrow_udf(score, "struct<score: double, passages: array<struct<first: long, last: long, score: double>>>"
                       ).asNondeterministic()(text)


def is_held_out() -> Column:
    """A fifth of the documents, picked by the CRC-32 of their id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document's toxic probability: ``doc_id, held_out, score, predicted, passages``."""
    docs = read_table(spark, tables_root, "documents")
    labels = read_table(spark, tables_root, "labels").select("doc_id", "toxic").filter(~is_held_out())
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity_column(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.passages")
