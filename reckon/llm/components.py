"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.staging import stage


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours ``b`` of every ``a`` to the least among them and ``a``.

    With ``larger_only`` just those above ``a`` move; otherwise all do, and ``a`` with them.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = edges.join(least, "a")
    linked = joined.where(F.col("b") != F.col("least"))
    if larger_only:
        linked = linked.where(F.col("b") > F.col("a"))
        return linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(joined.select("a", F.col("least").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of the links ``a``, ``b``; the root is the least node reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least one, then its smaller ones. No step gathers a
    node's neighbours, and the number of links never grows, so a component
    may be of any size. Each round is written to shared storage.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where(F.col("a") != F.col("b")).distinct(), "links")
    before = links.select(state).first()[0]
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stage(_to_least(_to_least(both, True).distinct(), False).distinct(), "links")
        now = links.select(state).first()[0]
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
