"""Mixing sources to target weights by Pareto order sampling.

A source's target is a multiple of its size. The whole part of that multiple is taken as whole
copies of every document. For the rest, each document has an inclusion probability ``p`` that rises
with its length, as long documents teach more about long contexts; over a source, the words expected
from these probabilities are the missing ones. A document's place is the ratio of its random odds
``u / (1 - u)`` to its inclusion odds ``p / (1 - p)``, and documents enter in the order of that
ratio until the source's remaining words are filled. The random number comes from a hash of the
document's id, so reruns agree. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finlake.llm.common import WORD, kept, read_table

#: Weights of the sources in their order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the whole mix as a multiple of all words.
BUDGET = 1.5
#: A source, and so a document, is taken at most this many times.
MAX_COPIES = 2.0
#: Order ratios are counted in this many steps per source; only the documents of the step in which
#: a source fills up are ranked one by one.
STEPS = 1 << 16
#: A document of this many words has half of the appeal that the longest ones come near to.
HALF_APPEAL = 500
#: How far inclusion probabilities spread by appeal: 0 makes them equal within a source, 1 lets
#: them reach 0 or 1.
SPREAD = 0.8


def _appeal(size: Column) -> Column:
    """Appeal of a document by its words, from 0 to 1000; whole numbers add up alike in any order."""
    return F.floor(1000 * size / (size + HALF_APPEAL))


def source_targets(sizes: DataFrame, budget: float = BUDGET, max_copies: float = MAX_COPIES,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Target words per source: ``source, source_size, source_appeal, target``.

    ``source_appeal`` is the mean appeal of the source's words.

    ``sizes`` has ``source, size``. Sources are weighed in code-point order, null last. Targets are
    in proportion to the weights, except for sources that this would take above ``max_copies``
    times their size: they stop there and the others share the excess by weight. With the sources
    in the order of limit over weight, the capped ones come first, so one running sum finds them.
    """
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.sum(F.col("size") * _appeal(F.col("size"))) / F.sum("size")).alias("source_appeal"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.row_number().over(named) - 1) % len(weights) + 1)
    filling = Window.orderBy("fill_level", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    limited = (by_source.withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
               .withColumn("fill_level", F.col("most") / F.col("weight"))
               .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget)))
               .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                           / F.sum("weight").over(after)))
    # From the first source that is not capped on, the level only falls; the first one's holds for all.
    common = F.max(F.when(F.col("level") <= F.col("fill_level"), F.col("level"))).over(Window.partitionBy())
    return limited.withColumn("common", common).select(
        "source", "source_size", "source_appeal",
        F.when(F.col("common").isNull(), F.col("most"))
        .otherwise(F.least("most", F.col("weight") * F.col("common"))).alias("target"))


def inclusion_probability(share: Column, size: Column, source_appeal: Column) -> Column:
    """Probability that a document enters when ``share`` of its source's words is missing.

    It moves away from ``share`` with the document's appeal, by a step that keeps it between 0 and 1
    for every appeal. Weighed by size, the moves of a source cancel out.
    """
    room = F.least(share / source_appeal, (1 - share) / (1000 - source_appeal))
    return share + F.coalesce(SPREAD * room * (_appeal(size) - source_appeal), F.lit(0.0))


def _order_ratio(id_col: Column, probability: Column) -> Column:
    """Random odds over inclusion odds; the probability lies strictly between 0 and 1."""
    u = (F.pmod(F.xxhash64(F.lit("mix"), id_col), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    return (u / (1 - u)) / (probability / (1 - probability))


def _placed(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, source, size, ...``) with their source's columns, order ratio and its step."""
    sources = targets.withColumnRenamed("source", "target_source")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = times - F.floor(times)
    chance = inclusion_probability(share, F.col("size"), F.col("source_appeal"))
    ratio = F.when(share > 0, _order_ratio(F.col("doc_id"), chance))
    # ratio / (1 + ratio) is as ordered as the ratio and lies between 0 and 1
    return rows.withColumns({"whole": F.floor(times).cast("int"), "ratio": ratio,
                             "step": F.floor(ratio / (1 + ratio) * STEPS).cast("int")})


def sampling_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the place in each source's order where its target is filled.

    ``sizes`` has ``doc_id, source, size``. Documents enter before ``cut_step``, and in that step
    below ``cut_ratio`` (null: all). The cut lies within half a document of the target.
    """
    rows = _placed(sizes, targets).filter("ratio is not null").withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (rows.groupBy("source", "step").agg(F.sum("size").alias("step_size"), F.max("missing").alias("missing"))
             .withColumn("before", F.coalesce(F.sum("step_size").over(before), F.lit(0)))
             .filter("before < missing").groupBy(F.col("source").alias("cut_source"))
             .agg(F.max(F.struct("step", "before")).alias("last")).select("cut_source", "last.*")
             .withColumnRenamed("step", "cut_step"))
    ranked = Window.partitionBy("source").orderBy("ratio", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ratios = (rows.join(steps, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("step") == F.col("cut_step")))
              .withColumn("taken", F.col("before") + F.coalesce(F.sum("size").over(ranked), F.lit(0)))
              .groupBy("cut_source", "cut_step")
              .agg(F.min(F.when(F.col("taken") + F.col("size") / 2 > F.col("missing"), F.col("ratio"))).alias("cut_ratio")))
    return targets.join(ratios, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")


def sample_mix(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, source, size, ...``) with ``source_size, target`` and their ``copies`` in the mix.

    Columns of ``docs`` with the names of added ones are replaced.
    """
    docs = docs.drop(*cuts.columns[1:], "whole", "ratio", "step", "copies")
    taken = (F.col("step") < F.col("cut_step")) | (F.col("step") == F.col("cut_step")) & (
        F.col("cut_ratio").isNull() | (F.col("ratio") < F.col("cut_ratio")))
    return _placed(docs, cuts).withColumn("copies", F.col("whole") + F.coalesce(taken, F.lit(False)).cast("int")).select(
        *docs.columns, "source_size", "target", "copies")


def plan_mix(sizes: DataFrame) -> DataFrame:
    """Targets and cuts of all sources in ``sizes``, settled once."""
    return kept(sampling_cuts(sizes, kept(source_targets(sizes), "mix-targets")), "mix-cuts")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each document as often as it has copies, same columns."""
    # The rows travel as one column, so no column of theirs clashes with the names used here.
    rows = docs.select("doc_id", "source", _words(), F.struct("*").alias("document"))
    mix = sample_mix(rows, plan_mix(kept(document_sizes(docs), "mix-sizes")))
    return mix.filter("copies > 0").select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` with the number of words of each text; a null text has none."""
    return docs.select("doc_id", "source", _words())


def source_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """The mix over all documents: ``doc_id, size, source_size, target, taken``.

    ``taken`` is the number of words that the mix takes from a document, repeats counted.
    """
    sizes = kept(document_sizes(read_table(spark, tables_root, "documents")), "mix-sizes")
    mix = sample_mix(sizes, plan_mix(sizes))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).cast("long").alias("taken"))
