"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the least node reachable, for every node in links (a, b).

    Links are rewired in turns: each node's larger neighbours move to its least
    neighbour, then each node's smaller ones do, until nothing changes. Rows
    never exceed the links plus the nodes, and a node with many neighbours only
    needs their minimum, which is pre-aggregated. Each turn is checkpointed, so
    a lost executor costs at most one turn.
    """
    edges = cut_lineage(links.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        edges = cut_lineage(_to_least(_to_least(edges, larger_only=True), larger_only=False))
        # The links are stable when they repeat: count, and an order-free sum of row hashes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to its least neighbour or itself; pairs have a < b.

    The join uses a key derived from the node, so Spark shuffles both sides for
    it and adaptive execution can split the rows of a node with many neighbours.
    """
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if not larger_only:
        both = both.where("v < u").unionAll(least.select("u", F.col("u").alias("v")))
    else:
        both = both.where("v > u")
    key = F.expr("~u").alias("key")
    moved = both.select(key, "v").join(least.select(key, "m"), "key").where("v != m")
    return moved.select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")).distinct()
