"""Connected components of a link table, computed with joins and saved steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import saved
from reelstats.operators.skew import frequent_keys, salted_join


def _join_roots(edges: DataFrame, root: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour ``m`` of ``a``; the links of a node with very many are spread."""
    return salted_join(edges, root, "a", hot_keys=frequent_keys(edges, "a"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones.  The
    table never grows, and the number of steps is logarithmic in practice.
    Returns ``id`` and ``component``, without rows for ids that have no link.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = saved(_join_roots(both.where("b > a"), root).select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(root.where("a > m").select("a", F.col("m").alias("b"))).distinct(), "links")
        root = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(_join_roots(edges, root).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .unionByName(root.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
