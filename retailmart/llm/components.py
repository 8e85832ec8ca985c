"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable vertex of every linked vertex.

    ``links`` has columns ``a`` and ``b`` (comparable, not null); direction, repeats and self-links do not
    matter.  Returns ``vertex`` and ``root``, one row per vertex of a link between two different vertices.

    Alternates two rewrites that keep the components: every vertex hands its larger neighbours to its
    smallest one, then its smaller neighbours too.  The links never grow in number, and a path of n vertices
    becomes a star around its smallest vertex in about log(n) rounds.  Each round is one stored table.
    """
    current = stored(_downward(links), "links")
    before = _state(current)
    while before[0]:
        current = stored(_join_smaller(_join_larger(current)), "links")
        after = _state(current)
        if after == before:
            break
        before = after
    leaves = current.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return leaves.unionByName(current.select(F.col("b").alias("vertex"), F.col("b").alias("root"))).distinct()


def _downward(links: DataFrame) -> DataFrame:
    """Every link once, from its larger vertex ``a`` to its smaller vertex ``b``."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _join_larger(links: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest of the vertex and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    larger = links.select(F.col("b").alias("v"), F.col("a").alias("up"))
    lows = smallest.withColumnRenamed("a", "v")
    return (larger.join(lows, "v", "left")
            .select(F.col("up").alias("a"), F.coalesce("low", "v").alias("b")).distinct())


def _join_smaller(links: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    lows = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lows.withColumnRenamed("low", "b")).distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free digest: equal for two rounds only when nothing moved."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)
