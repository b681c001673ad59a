"""Connected components of a graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import work_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component (min-label propagation).

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst``.  Each round joins
    labels along edges and keeps the minimum; rounds stop when no label
    changes.  Labels are checkpointed every round, so lineage stays short.
    """
    work_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()  # every round reads them
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "src"), "src")
                  .select(F.col("dst").alias("node"), "label"))
        updated = (labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
                   .checkpoint())
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels
