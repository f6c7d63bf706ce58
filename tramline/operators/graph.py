"""Connected components on DataFrames, in a number of rounds that grows with the logarithm of the longest chain.

Every round links each node's neighbours to the smallest node among them, first the larger neighbours, then the smaller
ones.  This keeps the components and turns each into a star around its smallest node.  Minima are aggregated before they
are joined, so a node with very many neighbours is no burden for one task.  Each round's links are checkpointed: lineage
stays short, and a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.session import checkpoint_root


def _to_smallest(links: DataFrame, moved: Column) -> DataFrame:
    """Link ``b`` of each (a, b), if ``moved``, and a itself to the smallest node among a and its ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select(F.col("a").alias("_a"), F.least("_a", "_b").alias("_least"))
    joined = links.join(least, F.col("a") == F.col("_a"))
    return joined.where(moved).select(F.col("b").alias("a"), F.col("_least").alias("b"))


def stars(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id) of every node of undirected ``edges`` (src, dst) that is not the smallest."""
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, F.col("b") > F.col("a")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("b"))
        links = _to_smallest(links, F.col("b") > F.col("_least")).unionByName(smallest).distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``id``) with the smallest node id of its component, however long its chains are.

    ``edges`` has ``src`` and ``dst`` (undirected).  Returns ``id`` and ``component``.
    """
    found = stars(edges).withColumnRenamed("id", "_id")
    joined = nodes.select("id").distinct().join(found, F.col("id") == F.col("_id"), "left")
    return joined.select("id", F.coalesce("component", "id").alias("component"))
