"""Document quality by co-training two classifiers.

One classifier sees the content of a text, the other only what is known about it: language, source
and length. In each round either one labels the documents it is surest of for the other, and both
are fitted further. Their outputs are then calibrated on labelled documents and combined, and all
documents are scored.

Only the labelled documents are a bounded sample. Features of all documents are computed once and
kept; every round then reads those of all unlabelled ones, finds the confident shares by quantile,
and fits from sums of gradients, so no document's features leave the executors.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finlake.llm.common import kept, read_table
from finlake.llm.toxicity import is_held_out

#: Labelled documents that the classifiers are fitted on, at most; a hash of the id picks them.
LABELLED_DOCS = 10_000
ROUNDS = 4
#: Steps per round, each from where the last one ended.
STEPS = 2
#: Errors that a classifier makes on labelled documents among its surest ones, at most, and as a share
#: of those that the same label for all documents would make. Else it has nothing to teach there.
MOST_ERRORS = 0.1
ERROR_SHARE = 0.25
#: Share of the unlabelled documents that a classifier labels for the other, more in each round.
CONFIDENT_SHARE = 0.05
#: Slots that languages and sources are hashed into.
SLOTS = 32
#: Features of a text's content, before those of its page.
CONTENT = 10


def content_features(text: str | None) -> list[float]:
    """Shape of a text: variety, repetition, word lengths and kinds of characters."""
    text = text or ""
    words = text.lower().split()
    if not words:
        return [0.0] * 10
    n, counts = len(words), Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    lines = [line for line in text.split("\n") if line.strip()]
    letters = sum(len(w) for w in words if w.isalpha())
    size = len(text)
    return [1.0, len(counts) / n ** 0.8, counts.most_common(1)[0][1] / n, repeats, len(set(lines)) / len(lines),
            size / n / 10, letters / size, sum(map(text.count, "0123456789")) / size, sum(map(text.count, "|#*{}<>=_")) / size,
            len(zlib.compress(text.encode(), 1)) / (size + 50)]


def page_features(lang: str | None, source: str | None, size: int) -> list[float]:
    """Length, and language and source as slots."""
    return [math.log1p(size) / 10, zlib.crc32((lang or "").encode()) % SLOTS, zlib.crc32((source or "").encode()) % SLOTS]


def views_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What either classifier sees of feature rows: content, and length with one column per slot."""
    size, at = rows[:, CONTENT], np.arange(len(rows))
    page = np.zeros((len(rows), 2 + 2 * SLOTS))
    page[:, 0], page[:, 1] = size, size ** 2
    page[at, 2 + rows[:, CONTENT + 1].astype(int)] = 1
    page[at, 2 + SLOTS + rows[:, CONTENT + 2].astype(int)] = 1
    return rows[:, :CONTENT], page


class View(NamedTuple):
    """A logistic classifier on scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def design(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.mean) / self.scale, np.ones(len(x))]

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.design(x) @ self.weights

    def slopes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient of the likelihood of labels ``y`` in the first row, and a bound of its curvature below.

        With the bound no step overshoots, also from a fit that has no doubts left.
        """
        design = self.design(x)
        z = np.clip(design @ self.weights, -30, 30) + 1e-9
        return np.vstack([design.T @ (y - 1 / (1 + np.exp(-z))), (design * (np.tanh(z / 2) / (2 * z))[:, None]).T @ design])

    def moved(self, slopes: np.ndarray) -> View:
        """After one step uphill, with a slight pull towards zero."""
        penalty = np.eye(len(self.weights))
        penalty[-1, -1] = 1e-3
        step = np.linalg.solve(slopes[1:] + penalty, slopes[0] - penalty @ self.weights)
        return self._replace(weights=self.weights + np.clip(step, -3, 3))


def fit_view(x: np.ndarray, y: np.ndarray) -> View:
    """Logistic regression; both classes weigh as they occur."""
    # A feature that hardly differs here may do so elsewhere, so its scale has a lower bound.
    view = View(x.mean(0), np.maximum(x.std(0), 0.01), np.zeros(x.shape[1] + 1))
    for _ in range(50):
        view = view.moved(view.slopes(x, y))
    return view


class QualityModel(NamedTuple):
    """Both views and the curve that combines their logits."""

    content: View
    page: View
    combined: View

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for feature rows."""
        logits = np.stack([view.logits(x) for view, x in zip(self[:2], views_of(rows))], 1)
        return 1 / (1 + np.exp(-np.clip(self.combined.logits(logits), -30, 30)))


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: the features of every row of ``docs`` (``doc_id, text, lang, source``), kept."""
    def rows(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(_rows(texts, langs, sources), pa.list_(pa.float32()))

    x = F.arrow_udf(rows, "array<float>").asNondeterministic()("text", "lang", "source")
    return kept(docs.select("doc_id", x.alias("x")), "quality-features")


def _rows(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> list[list[float]]:
    return [content_features(t) + page_features(a, b, len(t or "")) for t, a, b in
            zip((x.as_py() for x in texts), langs.to_pylist(), sources.to_pylist())]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), CONTENT + 3)


def _confident(views: list[View], free: DataFrame, low: float, high: float) -> list[tuple[float, float]]:
    """Per view, the logits below and above which it is among its surest on the unlabelled documents."""
    def logits(column: pa.Array) -> pa.Array:
        return pa.array(np.stack([view.logits(x) for view, x in zip(views, views_of(_matrix(column)))], 1).tolist(), pa.list_(pa.float64()))

    scored = free.select(F.arrow_udf(logits, "array<double>").asNondeterministic()("x").alias("y"))
    found = scored.agg(*(F.percentile_approx(F.col("y")[i], [low, 1 - high], 10_000) for i in range(2))).first()
    return [tuple(ends) if ends else (-math.inf, math.inf) for ends in found]


def _reliable(ends: tuple[float, float], logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """``ends`` without those where labelled documents prove the classifier wrong, or do not occur."""
    def holds(sure: np.ndarray, label: int) -> bool:
        return sure.any() and (y[sure] != label).mean() <= min(MOST_ERRORS, ERROR_SHARE * (y != label).mean())

    low, high = ends
    return low if holds(logits <= low, 0) else -math.inf, high if holds(logits >= high, 1) else math.inf


def _taught_slopes(views: list[View], teachers: list[View], ends: list[tuple[float, float]], free: DataFrame) -> list[np.ndarray]:
    """Per view, the summed slopes over the documents that the other one labels, per such document."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(view.weights) + 1, len(view.weights))) for view in views]
        count = np.zeros(2)
        for batch in batches:
            seen = views_of(_matrix(batch.column("x")))
            for pupil in (0, 1):
                sure, (low, high) = teachers[1 - pupil].logits(seen[1 - pupil]), ends[1 - pupil]
                taught = (sure <= low) | (sure >= high)
                sums[pupil] += views[pupil].slopes(seen[pupil][taught], (sure[taught] >= high).astype(float))
                count[pupil] += taught.sum()
        yield row(np.concatenate([count, *(s.ravel() for s in sums)]))

    def row(values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([values.tolist()], pa.list_(pa.float64()))], ["sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for values in batch.column("sums"):
                values = np.asarray(values.values)
                total = values if total is None else total + values
        if total is not None:
            yield row(total)

    # Summed on the executors first: the driver gets a few rows, however many tasks there are.
    parts = free.select("x").mapInArrow(partial, "sums array<double>").repartition(8).mapInArrow(added, "sums array<double>").collect()
    total = np.sum([part.sums for part in parts], 0)
    cut = 2 + (len(views[0].weights) + 1) * len(views[0].weights)
    return [values.reshape(-1, len(view.weights)) / max(1, n) for view, values, n in zip(views, (total[2:cut], total[cut:]), total[:2])]


def co_train(features: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit from ``quality_features`` and ``labels`` (``doc_id, quality``).

    Of repeated labels the larger counts. Every fourth labelled document is set aside to calibrate
    and combine the views. The documents that a classifier gets from the other one weigh together as
    much as their share of the labelled ones, whatever the size of the corpus. Returns None without
    labels of both classes.
    """
    labels = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, labelled_docs / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    marked = features.join(F.broadcast(chosen), "doc_id", "left")
    rows = marked.filter("quality is not null").toPandas().sort_values("doc_id", kind="stable")
    free, y = marked.filter("quality is null"), rows["quality"].to_numpy(float)
    aside = np.arange(len(y)) % 4 == 0
    if any(len(set(part)) < 2 for part in (y[aside], y[~aside])):
        return None
    seen, y_seeds = views_of(np.array(rows["x"].tolist(), float)), y[~aside]
    seeds = [x[~aside] for x in seen]
    views, good = [fit_view(x, y_seeds) for x in seeds], float(y_seeds.mean())
    for number in range(1, rounds + 1):
        teachers, taken = views, CONFIDENT_SHARE * number
        ends = [_reliable(pair, view.logits(x), y) for pair, view, x in
                zip(_confident(teachers, free, taken * (1 - good), taken * good), teachers, seen)]
        for _ in range(STEPS):
            taught = _taught_slopes(views, teachers, ends, free)
            views = [view.moved(view.slopes(x, y_seeds) + taken * len(y_seeds) * extra) for view, x, extra in zip(views, seeds, taught)]
    logits = np.stack([view.logits(x[aside]) for view, x in zip(views, seen)], 1)
    return QualityModel(*views, fit_view(logits, y[aside]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on ``docs`` (``doc_id, text, lang, source``) and ``labels`` (``doc_id, quality``), see ``co_train``."""
    return co_train(quality_features(docs), labels)


def quality_column(model: QualityModel | None, text: Column, lang: Column, source: Column) -> Column:
    """Probability that a document is of good quality; 0.5 without a model. Null texts count as empty."""
    def score(texts: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(_scores(model, np.array(_rows(texts, langs, sources), float)), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text, lang, source)


def _scores(model: QualityModel | None, rows: np.ndarray) -> np.ndarray:
    return np.full(len(rows), 0.5) if model is None or not len(rows) else model.score(rows)


def quality_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document's quality: ``doc_id, held_out, score, predicted, kept``.

    Labels of held-out documents are never learned.
    """
    features = quality_features(read_table(spark, tables_root, "documents"))
    model = co_train(features, read_table(spark, tables_root, "labels").select("doc_id", "quality").filter(~is_held_out()))
    score = F.arrow_udf(lambda x: pa.array(_scores(model, _matrix(x)), pa.float64()), "double").asNondeterministic()
    good = F.col("score") >= 0.5
    return features.select("doc_id", is_held_out().alias("held_out"), score("x").alias("score")).select(
        "doc_id", "held_out", "score", good.cast("int").alias("predicted"), good.alias("kept"))
