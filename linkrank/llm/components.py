"""Connected components of a large sparse graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours on each vertex's least neighbour: those above it, or itself and those below it."""
    around = edges if not large else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    hung = around.join(least, "a")
    if large:
        out = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(member, root)`` for every vertex of ``edges (a, b)``; the root is the component's least vertex."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a != b").select(larger, smaller).distinct(), "edges")
    seen = None
    while True:
        edges = stored(_star(_star(edges, True), False), "edges")
        # Every vertex hangs on one root once no vertex has two neighbours below or is both root and member.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    members = edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
    return members.unionByName(members.select(F.col("root").alias("member"), "root").distinct())
