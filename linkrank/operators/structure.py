"""How pages hang together: mutual reach, triangles, and the dense core.

All of it works on the numbered graph and brings only single numbers to the
driver. Hubs are never expanded: each step hands on one value per link and adds
up, or starts from the less linked end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.numbered import NumberedGraph, both_ways
from linkrank.session import stored


def _least_ends(links: DataFrame, pages: DataFrame) -> DataFrame:
    """``(id, up, down)``: the least page that reaches each page, and the least that it reaches.

    Values travel one link a step and then jump: what reaches a page's ``up``
    reaches the page as well. Numbers are unrelated to links, so the
    distance covered about doubles with each step, however long a path is.
    Joins are merge joins at any size: small tables broadcast in every step
    would add up to far more on the driver than one of them holds.
    """
    links = links.hint("merge")
    ends = stored(pages.select("id", F.col("id").alias("up"), F.col("id").alias("down")), "reach")
    seen = None
    while True:
        from_a = links.join(ends.select(F.col("id").alias("a"), "up"), "a").select(F.col("b").alias("id"), "up", F.lit(None).cast("long").alias("down"))
        from_b = links.join(ends.select(F.col("id").alias("b"), "down"), "b").select(F.col("a").alias("id"), F.lit(None).cast("long").alias("up"), "down")
        step = ends.unionByName(from_a).unionByName(from_b).groupBy("id").agg(F.min("up").alias("up"), F.min("down").alias("down"))
        above = ends.select(F.col("id").alias("up"), F.col("up").alias("further_up")).hint("merge")
        below = ends.select(F.col("id").alias("down"), F.col("down").alias("further_down")).hint("merge")
        jumped = step.join(above, "up").join(below, "down").select(
            "id", F.least("up", "further_up").alias("up"), F.least("down", "further_down").alias("down")
        )
        ends = stored(jumped, "reach")
        # Values only fall, so equal sums mean that none did.
        now = ends.agg(F.sum(F.col("up").cast("decimal(38,0)")), F.sum(F.col("down").cast("decimal(38,0)"))).first()
        if now == seen:
            return ends
        seen = now


def mutual_reach_groups(graph: NumberedGraph) -> DataFrame:
    """``(title, group, pages)``: pages that can all reach each other, named by their smallest title.

    Pages whose least ends are one and the same page form its group. Links
    between pages with other ends than each other's can be in no group and go;
    what is left is treated again, in pieces that shrink as fast as those of
    a sort by random pivots.
    """
    links, groups = graph.links, []
    while not links.isEmpty():
        pages = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct()
        ends = _least_ends(links, pages)
        groups.append(ends.where("up = down").select("id", F.col("up").alias("root")))
        open_ends = ends.where("up != down")
        links = stored(
            links.join(open_ends.select(F.col("id").alias("a"), "up", "down").hint("merge"), "a")
            .join(open_ends.select(F.col("id").alias("b"), F.col("up").alias("up_b"), F.col("down").alias("down_b")).hint("merge"), "b")
            .where("up = up_b AND down = down_b")
            .select("a", "b"),
            "open-links",
        )
    rooted = graph.titles.withColumn("root", F.col("id"))
    if groups:
        found = groups[0]
        for more in groups[1:]:
            found = found.unionByName(more)
        rooted = graph.titles.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    rooted = stored(rooted.select("title", "root"), "rooted-pages")
    named = rooted.groupBy("root").agg(F.min("title").alias("group"), F.count(F.lit(1)).alias("pages"))
    return rooted.join(named, "root").select("title", "group", "pages")


def degree_ordered(pairs: DataFrame) -> DataFrame:
    """Neighbour pairs ``(a, b, place)`` turned so that ``a`` has fewer neighbours than ``b``, or as many and a smaller id.

    ``place`` is where ``b`` stands in that order. From its ``a`` side no page
    has more pairs than the square root of twice their number, however many
    neighbours it has.
    """
    degrees = stored(both_ways(pairs).groupBy("a").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    first = degrees.select("a", F.struct("degree", F.col("a").alias("id")).alias("place_a"))
    second = degrees.select(F.col("a").alias("b"), F.struct("degree", F.col("a").alias("id")).alias("place_b"))
    both = pairs.join(first, "a").join(second, "b")
    lower, upper = F.least("place_a", "place_b"), F.greatest("place_a", "place_b")
    return both.select(lower["id"].alias("a"), upper["id"].alias("b"), upper.alias("place"))


def wedges(ordered: DataFrame) -> DataFrame:
    """``(a, b, c)``: two neighbours of ``a`` that come after it in the order, ``b`` before ``c``."""
    other = ordered.select("a", F.col("b").alias("c"), F.col("place").alias("further"))
    return ordered.join(other, "a").where("place < further").select("a", "b", "c")


def neighbour_triangles(graph: NumberedGraph) -> DataFrame:
    """``(title, neighbours, triangles, clustering)`` of every page.

    ``triangles`` counts the pairs of a page's neighbours that are neighbours
    themselves and ``clustering`` their share, null below two neighbours.
    Every triangle is found once, from its least linked page.
    """
    pairs = stored(graph.neighbours(), "neighbours")
    ordered = stored(degree_ordered(pairs), "ordered-neighbours")
    closing = ordered.select(F.col("a").alias("b"), F.col("b").alias("c"))
    closed = wedges(ordered).join(closing, ["b", "c"], "left_semi")
    triangles = closed.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    degrees = both_ways(pairs).groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    counts = graph.titles.join(degrees, "id", "left").join(triangles, "id", "left").select(
        "title", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("triangles", F.lit(0)).alias("triangles")
    )
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counts.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))


def core_numbers(graph: NumberedGraph) -> DataFrame:
    """``(title, core)``: the greatest k for which the page is in the k-core.

    Every page starts with its number of neighbours and then takes, round
    after round, the greatest k such that k neighbours hold k or more. The
    values fall to the core numbers. A page gets its neighbours' values as
    counts, added up on the way, so a hub costs no more than its own value.
    """
    pairs = stored(both_ways(graph.neighbours()), "neighbours")
    cores = stored(pairs.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("core")), "cores")
    seen = None
    while True:
        own = cores.select(F.col("id").alias("a"), F.col("core").alias("own"))
        other = cores.select(F.col("id").alias("b"), F.col("core").alias("other"))
        values = pairs.join(other, "b").join(own, "a").groupBy("a", F.least("own", "other").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("value")))
        held = values.select("a", F.least("value", at_least).cast("int").alias("core"))
        cores = stored(held.groupBy(F.col("a").alias("id")).agg(F.max("core").alias("core")), "cores")
        now = cores.agg(F.sum("core")).first()[0]
        if now == seen:
            break
        seen = now
    return graph.titles.join(cores, "id", "left").select("title", F.coalesce("core", F.lit(0)).alias("core"))
