"""Total orders over rankings: positions, top-k and top-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import materialize


def rank_order() -> list[F.Column]:
    """Rank descending, ties by title in code point order (UTF-8 byte order)."""
    return [F.desc("rank"), F.asc("title")]


def numbered_in_order(
    df: DataFrame, order: list[F.Column], within: tuple[str, ...] = (), reliable: bool = True
) -> DataFrame:
    """Globally sort ``df`` and number its rows from 1 in a column ``position``.

    ``within`` names columns that ``order`` sorts by first; numbering then
    starts anew for each of their values, which must not be null.

    The sort is range-partitioned over all tasks. Each task then tags its
    rows with its partition id and a row id; the rows are materialised, one
    count per partition (and value) gives its offset, and a position is the
    offset plus the place within the partition. That small table is bounded by
    the partition count and not by the data, so it is broadcast. The result
    stays in order partition by partition, which writers rely on.
    """
    tagged = df.orderBy(*order).select(
        *df.columns,
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    tagged = materialize(tagged, reliable)
    parts = tagged.groupBy("part", *within).agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("rows")
    )
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part", *within, "first_id", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")
    )
    return tagged.join(F.broadcast(parts), ["part", *within]).select(
        (F.col("before") + F.col("row_id") - F.col("first_id") + F.lit(1)).alias("position"),
        *df.columns,
    )


def sorted_with_positions(ranks: DataFrame, reliable: bool = True) -> DataFrame:
    """``(position, title, rank)``: rank descending, ties by title."""
    return numbered_in_order(ranks.select("title", "rank"), rank_order(), reliable=reliable)


def sort_ranks(ranks: DataFrame, reliable: bool = True) -> DataFrame:
    """Every page with its 1-based position by rank descending, then title.

    Equal ranks are all kept; there is no limit.
    """
    return sorted_with_positions(ranks, reliable)


def top_ranks(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best pages as ``(position, title, rank)``.

    Runs as a per-task top-k followed by a merge of at most ``k`` rows per
    task, so no full sort happens. Ties at the cut go to the smaller title.
    """
    best = ranks.select("title", "rank").orderBy(*rank_order()).limit(k)
    # At most k rows reach this window.
    place = Window.orderBy(*rank_order())
    return best.select(
        F.row_number().over(place).cast("long").alias("position"), "title", "rank"
    )


def top_per_group(ranks: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` best rows of each ``group`` with their place in it.

    Spark inserts a partial per-task limit before the shuffle, so a group
    holding most pages sends at most ``k`` rows from each task.
    """
    place = Window.partitionBy(group).orderBy(*rank_order())
    return (
        ranks.withColumn("position", F.row_number().over(place))
        .where(F.col("position") <= F.lit(k))
    )
