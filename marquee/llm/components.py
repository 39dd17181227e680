"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def _hooked(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself."""
    pairs = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = edges.select(F.explode(pairs).alias("e")).select("e.*") if both_ways else edges
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = sides.join(least, "a")
    if both_ways:
        made = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        made = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own)
    return made.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every node of ``edges`` (a, b): the least id it is connected with.

    Alternates two rewirings that keep components and shorten paths until every node
    hangs on its component's least one. Each round is a few joins over a table no larger than
    the edges and is written to the shared folder, so a lost executor costs one round.
    """
    # Every edge points from its larger end to its smaller one.
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        edges = stored(_hooked(stored(_hooked(edges, True), "components"), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
