"""What changed between two dumps, and between two rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.order import numbered_in_order


def dump_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(title, status, links_added, links_removed)`` per changed page.

    Takes the collapsed pages of two dumps. Link order does not matter,
    repeats do. Pages meet on their title and unchanged ones leave at once, so
    only changed lists are taken apart.
    """

    def real_links(pages: DataFrame, side: str) -> DataFrame:
        links = F.sort_array(F.filter("links", lambda x: x != F.lit("")))
        return pages.select(F.col("title").alias(f"{side}_title"), links.alias(f"{side}_links"))

    def signed(links: str, sign: int) -> F.Column:
        marked = F.transform(links, lambda x: F.struct(x.alias("link"), F.lit(sign).alias("sign")))
        return F.coalesce(marked, F.array().cast("array<struct<link:string,sign:int>>"))

    both = real_links(earlier, "old").join(
        real_links(later, "new"), F.col("old_title") == F.col("new_title"), "full"
    )
    status = (
        F.when(F.col("old_title").isNull(), F.lit("new"))
        .when(F.col("new_title").isNull(), F.lit("gone"))
        .when(F.col("old_links") != F.col("new_links"), F.lit("relinked"))
    )
    changed = both.select(
        F.coalesce("old_title", "new_title").alias("title"),
        status.alias("status"),
        F.concat(signed("new_links", 1), signed("old_links", -1)).alias("links"),
    ).where(F.col("status").isNotNull())
    per_link = (
        changed.select("title", "status", F.explode_outer("links").alias("one"))
        .groupBy("title", "status", F.col("one.link").alias("link"))
        .agg(F.coalesce(F.sum("one.sign"), F.lit(0)).alias("more"))
    )
    return per_link.groupBy("title", "status").agg(
        F.sum(F.greatest("more", F.lit(0))).cast("long").alias("links_added"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).cast("long").alias("links_removed"),
    )


def ranking_movers(saved: DataFrame, ranks: DataFrame) -> DataFrame:
    """Pages of both rankings by how far they moved, numbered per direction.

    ``saved`` and ``ranks`` are ``(title, rank)`` with unique titles. Changes
    are rounded to 6 decimals; the largest move of each direction comes first,
    ties by title.
    """
    before = saved.select("title", F.col("rank").alias("saved_rank"))
    change = F.round(F.col("rank") - F.col("saved_rank"), 6)
    moved = before.join(ranks.select("title", "rank"), "title").withColumn("change", change)
    direction = F.when(F.col("change") > 0, "up").when(F.col("change") < 0, "down").otherwise("same")
    moved = moved.withColumn("direction", direction)
    order = [F.asc("direction"), F.abs("change").desc(), F.asc("title")]
    return numbered_in_order(moved, order, within=("direction",)).select(
        "title", "saved_rank", "rank", "change", "direction", "position"
    )
