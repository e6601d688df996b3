"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.corpus import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Each round hangs a node's larger neighbours on its smallest one, then its
    smaller neighbours likewise, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the
    component size. Neighbours are aggregated to a minimum before they move,
    and a node with very many links only ever meets them in joins, which
    adaptive execution splits. Each round is written to the shared folder, so
    a lost executor repeats one round at most. Links with a null end and links
    from a node to itself are ignored.
    """
    def hang(edges: DataFrame, neighbour_is_larger: bool) -> DataFrame:
        """From edges (a > b): link every larger (or smaller) neighbour of a node to the node's smallest."""
        if neighbour_is_larger:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
            moved = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            least = edges.groupBy("a").agg(F.min("b").alias("least"))
            moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    edges = materialize(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        edges = materialize(hang(hang(edges, True), False), "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
