"""Connected components by alternating large-star and small-star steps.

Every step links nodes to the smallest node around them, so a component shrinks to a star in a
number of rounds that grows with the logarithm of its size. Links are aggregated and joined, never
gathered per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.llm.common import kept


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with ``links`` (``a, b``): ``node, root``.

    The root is the smallest node of a component and has no row of its own. Links of a node with
    itself, repeated links and links with a null are ignored.
    """
    links = kept(links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                 .distinct(), "links")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(around, "high").filter("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(below, "high").select(F.expr(
            "inline(array(struct(high, least), struct(low as high, least)))")).toDF("high", "low")
        links = kept(small.filter("high != low").distinct(), "links")
        before, now = now, _fingerprint(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
