"""Connected components of a graph that may have hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import fresh_folder


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges with the least neighbour of ``a`` (least): grouped before it is joined, as hubs have many."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected edges (a, b).

    Returns node and root, the least node of its component; nodes without an
    edge are not listed.  Alternating steps tie each node's larger neighbours,
    then its smaller ones, to its least neighbour, until every component is a
    star.  The number of steps grows with the logarithm of the longest path.
    Each step's edges are stored in the shared work folder.
    """
    spark, folder = edges.sparkSession, fresh_folder(edges.sparkSession, "components")
    a, b, least = F.col("a"), F.col("b"), F.col("least")

    def store(table: DataFrame, step: int) -> DataFrame:
        table.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    edges = store(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), 0)
    step = 0
    # every component is a star if no node is tied to two others and no root is tied to any
    while edges.groupBy("a").count().where("count > 1").limit(1).count() or edges.join(
            edges.select(b.alias("a")), "a", "left_semi").limit(1).count():
        step += 1
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        large = _with_least(both).where(b > a).select(b.alias("a"), F.least(a, least).alias("b")).distinct()
        small = _with_least(large)
        edges = store(small.where(b != least).select(b.alias("a"), least.alias("b"))
                      .unionByName(small.select("a", least.alias("b"))).distinct(), step)
    return edges.select(a.alias("node"), b.alias("root"))
