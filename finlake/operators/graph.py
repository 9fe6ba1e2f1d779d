"""Connected components of entities linked through shared attribute values.

The links form a bipartite graph (entity - attribute value). Labels propagate as minima: each
attribute takes the smallest label of its entities, each entity the smallest label of its
attributes, until nothing changes. Every round is two hash aggregations, so a value shared by
very many entities is combined map-side and no pairs of entities are ever produced. Lineage is
cut every round with a reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlake.session import checkpoint_root


def ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))


def connected_components(links: DataFrame, node_col: str, attr_col: str, max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node in ``links``; the component is its smallest node id."""
    ensure_checkpoint_dir(links)
    edges = links.select(node_col, attr_col).distinct().checkpoint()
    labels = edges.select(node_col).distinct().withColumn("component", F.col(node_col)).checkpoint()
    for _ in range(max_rounds):
        attr_labels = edges.join(labels, node_col).groupBy(attr_col).agg(F.min("component").alias("__a"))
        proposed = edges.join(attr_labels, attr_col).groupBy(node_col).agg(F.min("__a").alias("__p"))
        updated = (labels.join(proposed, node_col, "left")
                   .select(node_col, F.least("component", F.coalesce("__p", "component")).alias("component"),
                           (F.col("__p") < F.col("component")).alias("__changed"))
                   .checkpoint())
        labels = updated.select(node_col, "component")
        if updated.filter("__changed").limit(1).count() == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
