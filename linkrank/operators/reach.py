"""How far clicks lead: from one page, from every page, and between guides and their targets.

The jobs from one page walk the prepared graph, whose edges and titles stay
where they are; a step moves only what pages hand to their targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbered import NumberedGraph
from linkrank.operators.rank import RankGraph, base_of, number_graph, receive
from linkrank.session import materialize, stored


def click_distances(graph: RankGraph, start: str) -> DataFrame:
    """``(title, clicks)``: the fewest clicks from page ``start`` to each page.

    Null for pages that cannot be reached, and for all pages when ``start``
    is none. One step per distance, each checkpointed; only whether a step
    found new pages reaches the driver.
    """
    begin = F.when(F.col("title") == F.lit(start), F.lit(0)).cast("int")
    pages = materialize(graph.titles.select("title", begin.alias("clicks")))
    edges = graph.edges.hint("merge")
    step = 0
    while not pages.where(F.col("clicks") == F.lit(step)).isEmpty():
        latest = pages.where(F.col("clicks") == F.lit(step)).select(F.col("title").alias("from"))
        reached = edges.join(latest, F.col("src") == F.col("from")).select("dst").distinct()
        step += 1
        found = F.when(F.col("dst").isNotNull(), F.lit(step)).cast("int")
        pages = materialize(
            pages.join(reached, F.col("title") == F.col("dst"), "left").select(
                "title", F.coalesce("clicks", found).alias("clicks")
            )
        )
    return pages


def ranks_around(
    graph: RankGraph, start: str, rounds: int = 10, damping: float = 0.85, checkpoint_every: int = 5
) -> DataFrame:
    """``(title, rank)`` of the pages that page ``start`` lends weight to.

    The start page begins with rank 1 and alone gets the base value in each
    round; everything else is handed on along links. Pages at 0 are left out.
    """
    is_start = F.col("title") == F.lit(start)
    ranks = graph.titles.select("title", F.when(is_start, 1.0).otherwise(0.0).alias("rank"))
    for k in range(1, rounds + 1):
        base = F.when(is_start, base_of(damping)).otherwise(0.0)
        received = receive(graph, ranks.where(F.col("rank") > 0))
        ranks = received.select("title", (base + F.lit(damping) * F.col("inbound")).alias("rank"))
        if k % checkpoint_every == 0 and k != rounds:
            ranks = materialize(ranks)
    return ranks.where(F.col("rank") > 0)


def pages_within_clicks(graph: NumberedGraph, clicks: int = 3, log_size: int = 11) -> DataFrame:
    """``(title, pages)``: about how many other pages each page leads to within ``clicks`` clicks.

    Every page keeps a sketch of the pages it reaches and takes in those of the
    pages it links to, once per click. A sketch has at most ``2**log_size``
    bytes and a standard error of ``1.04 / sqrt(2**log_size)``, 2.3% by
    default; small numbers are exact.
    """
    own = graph.titles.select(F.col("id").alias("a"), F.col("id").alias("b"))
    near = graph.links.unionByName(own)
    reached = stored(near.groupBy("a").agg(F.hll_sketch_agg("b", log_size).alias("sketch")), "reached-pages")
    for _ in range(1, clicks):
        there = reached.select(F.col("a").alias("b"), "sketch")
        # Tasks merge sketches before they move, so what most pages link to costs one sketch a task.
        reached = stored(near.join(there, "b").groupBy("a").agg(F.hll_union_agg("sketch").alias("sketch")), "reached-pages")
    # The page itself is always among what it reaches.
    others = reached.select(F.col("a").alias("id"), (F.hll_sketch_estimate("sketch") - 1).alias("pages"))
    return graph.titles.join(others, "id").select("title", "pages")


def hubs_and_authorities(pages: DataFrame, rounds: int = 10) -> DataFrame:
    """``(title, hub, authority)``: how well a page guides readers, and how much good guides point to it.

    In each round a page's authority is the sum of the hub scores of pages
    linking to it, and then its hub score that of the authorities it links to;
    repeated links count each time. The squares of either score sum to 1 over
    all pages. ``pages`` are collapsed ``(title, links)``.
    """
    graph, names = number_graph(pages)
    edges = stored(graph.edges.select("src", "dst", "multiplicity"), "edges")
    hubs = names.select(F.col("number").alias("src"), F.lit(1.0).alias("hub"))
    for _ in range(rounds):
        sent = edges.join(hubs, "src").groupBy("dst").agg(F.sum(F.col("hub") * F.col("multiplicity")).alias("authority"))
        authorities = _scaled(sent, "authority")
        back = edges.join(authorities, "dst").groupBy("src").agg(F.sum(F.col("authority") * F.col("multiplicity")).alias("hub"))
        hubs = _scaled(back, "hub")
    scored = names.join(hubs, F.col("number") == F.col("src"), "left").join(authorities, F.col("number") == F.col("dst"), "left")
    return scored.select("title", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))


def _scaled(scores: DataFrame, name: str) -> DataFrame:
    """Scores divided by the root of the sum of their squares."""
    scores = stored(scores, name)
    length = scores.agg(F.sqrt(F.sum(F.col(name) * F.col(name)))).first()[0]
    return scores.withColumn(name, F.col(name) / F.lit(length or 1.0))
