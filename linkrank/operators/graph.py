"""The link graph: degrees, edges, page resolution and collapsed pages.

Records are ``(title, links)`` rows, one per titled line, titles possibly
repeated. Pages are the distinct record titles, each with one collapsed
link list. Degrees are always counted before unresolved links are dropped:
a link to a missing page dilutes its sender's share even though the share
is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import out_degree_of


def out_degrees(records: DataFrame) -> DataFrame:
    """Add ``out_degree``: slots up to the record's last non-empty link."""
    return records.withColumn("out_degree", out_degree_of("links"))


def link_edges(records: DataFrame) -> DataFrame:
    """One ``(src, dst, out_degree)`` row per non-empty link occurrence.

    Repeated links, duplicate records and self-links each give their rows.
    Narrow: no shuffle.
    """
    with_degree = records.select(
        F.col("title").alias("src"), "links", out_degree_of("links").alias("out_degree")
    )
    # A plain explode has Spark filter on the links first, which parses every text again.
    exploded = with_degree.select("src", F.explode_outer("links").alias("dst"), "out_degree")
    return exploded.where(F.col("dst") != F.lit(""))


def record_titles(records: DataFrame) -> DataFrame:
    """The distinct titles of the records: the pages of the graph."""
    return records.select("title").distinct()


def resolve_links(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep edges whose ``dst`` is exactly some page title, byte for byte.

    A left semi join. Pass ``titles`` read from a stored table: adaptive
    execution then splits the task of a target that most pages link to, which
    it cannot do when the titles come straight from a ``distinct`` or from a
    checkpoint. ``out_degree`` is left as counted.
    """
    return edges.join(titles.select("title"), edges["dst"] == titles["title"], "left_semi")


def collapse_duplicate_titles(records: DataFrame) -> DataFrame:
    """One ``(title, links)`` row per page, keeping the greatest links array.

    Arrays compare element by element in code point order and a proper
    prefix is smaller, so a non-empty list always beats an empty one; lists
    are never merged. Each task first reduces its own records per title,
    so a title repeated on a tenth of all lines costs one row per task.
    """
    return records.groupBy("title").agg(F.max("links").alias("links"))


def edge_multiplicity(pages: DataFrame) -> DataFrame:
    """The static resolved edge list ``(src, dst, multiplicity, out_degree)``.

    ``pages`` are collapsed, so each ``(src, dst)`` pair comes from one
    list; repeats are merged into a count before the resolution join, which
    then moves one row per pair. Pages read from a stored table let that join
    split a hot target.
    """
    edges = link_edges(pages)
    pairs = edges.groupBy("src", "dst", "out_degree").agg(
        F.count(F.lit(1)).cast("int").alias("multiplicity")
    )
    return resolve_links(pairs, pages).select("src", "dst", "multiplicity", "out_degree")


def dangling_pages(pages: DataFrame) -> DataFrame:
    """Pages whose collapsed list has no non-empty link: they pass no rank."""
    return pages.where(out_degree_of("links") == F.lit(0)).select("title")


def linked_titles(pages: DataFrame) -> DataFrame:
    """Distinct non-empty targets of the collapsed lists."""
    exploded = pages.select(F.explode("links").alias("dst"))
    return exploded.where(F.col("dst") != F.lit("")).distinct()


def orphan_pages(pages: DataFrame) -> DataFrame:
    """Pages no collapsed list links to; they rank exactly at the base value."""
    targets = linked_titles(pages)
    return pages.select("title").join(targets, F.col("title") == F.col("dst"), "left_anti")
