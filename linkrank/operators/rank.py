"""Damped rank propagation over the link graph.

The rule, for ``iterations`` synchronous rounds with no convergence test::

    r0(record) = 1 / N                   N = non-empty dump lines
    r_k(page)  = base + damping * sum of shares the page receives
    base       = round(1 - damping, 15)  (exactly 0.15 for damping 0.85)

Round 1 is sent by every record, duplicates included, each with its own
degree. From round 2 each page sends ``rank / out_degree`` of its collapsed
list along every non-empty link occurrence. Shares to targets that are not
pages are lost, pages without links keep their rank to themselves, and
nothing is normalised.

Plan shape. The page titles are hash-partitioned by title and the resolved
edges by ``src`` into the same number of partitions, then materialised
once. A round joins the edges with the previous ranks on
``src = title`` (co-partitioned, so neither side moves), sums shares per
target with a partial sum in every task (a target linked from most pages
still sends one row per task), and left-joins the sums back onto the
titles. The left join keeps the titles' partitioning, so the next round's
join needs no shuffle either: one shuffle of partial sums per round.
Lineage is cut with a reliable checkpoint every few rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import (
    collapse_duplicate_titles,
    edge_multiplicity,
    link_edges,
)
from linkrank.session import default_partitions, materialize, stored


def base_of(damping: float) -> float:
    """The teleport term: ``1 - damping`` rounded to 15 decimals."""
    return round(1.0 - damping, 15)


def initial_rank(n: int) -> float:
    """Every record's starting rank, ``1 / N`` (0 when there are no lines)."""
    return 1.0 / n if n > 0 else 0.0


def init_ranks(records: DataFrame, n: int) -> DataFrame:
    """The starting state ``(title, rank, links)``: one row per record."""
    return records.select("title", F.lit(initial_rank(n)).alias("rank"), "links")


def link_contributions(edges: DataFrame, n: int) -> DataFrame:
    """First-round shares ``(src, dst, contribution)``: ``(1/N) / out_degree``."""
    share = F.lit(initial_rank(n)) / F.col("out_degree")
    return edges.select("src", "dst", share.alias("contribution"))


def inbound_sums(contributions: DataFrame) -> DataFrame:
    """``(dst, inbound)``: the sum of shares each target receives."""
    return contributions.groupBy("dst").agg(F.sum("contribution").alias("inbound"))


def attach_inbound(pages: DataFrame, sums: DataFrame) -> DataFrame:
    """Each page with its inbound sum, ``0.0`` when nothing reaches it.

    A left join from the pages, so sums for targets that are not pages are
    dropped. Columns of ``pages`` other than the title are carried along.
    """
    joined = pages.join(sums, pages["title"] == sums["dst"], "left")
    return joined.select(
        *[pages[c] for c in pages.columns],
        F.coalesce(sums["inbound"], F.lit(0.0)).alias("inbound"),
    )


def damped_ranks(attached: DataFrame, damping: float = 0.85) -> DataFrame:
    """Apply ``base + damping * inbound``; other columns but ``inbound`` kept."""
    rank = F.lit(base_of(damping)) + F.lit(damping) * F.col("inbound")
    keep = [c for c in attached.columns if c not in ("inbound", "rank")]
    cols = ["title", rank.alias("rank")] + [c for c in keep if c != "title"]
    return attached.select(*cols)


def project_ranks(state: DataFrame) -> DataFrame:
    """Drop the links of a state, keeping ``(title, rank)``."""
    return state.select("title", "rank")


@dataclass
class RankGraph:
    """The static inputs of every round after the first.

    ``titles`` holds ``(title)`` hash-partitioned by title; ``edges`` holds
    resolved ``(src, dst, multiplicity, out_degree)`` hash-partitioned by
    ``src`` into the same number of partitions. ``pages`` is the collapsed
    ``(title, links)`` table they were built from.
    """

    titles: DataFrame
    edges: DataFrame
    partitions: int
    pages: DataFrame


def prepare_graph(
    pages: DataFrame, partitions: int | None = None, reliable: bool = True
) -> RankGraph:
    """Build and materialise the per-round inputs from collapsed pages.

    The pages are written once as a table, and links are resolved against
    it under adaptive execution, which splits the task of a target that most
    pages link to. Titles and resolved edges are then each partitioned on
    their join key; the rounds do not need the link lists.
    ``partitions`` defaults to the session's shuffle partition count; any
    other count still gives the same ranks, but then every round has to
    move the titles to meet the partitioning of the sums.
    """
    spark = pages.sparkSession
    parts = partitions or default_partitions(spark)
    pages = stored(pages, "pages")
    resolved = stored(edge_multiplicity(pages), "edges")
    titles = pages.select("title").repartition(parts, "title").sortWithinPartitions("title")
    titles = materialize(titles, reliable)
    edges = resolved.repartition(parts, "src").sortWithinPartitions("src")
    edges = materialize(edges, reliable)
    return RankGraph(titles, edges, parts, pages)


def number_graph(pages: DataFrame, partitions: int | None = None) -> tuple[RankGraph, DataFrame]:
    """The prepared graph with a number in place of every title, and ``(number, title)``.

    For jobs of many rounds: what pages hand on and what each round keeps is
    then short, whatever the titles are. ``title``, ``src`` and ``dst`` of the
    graph hold numbers; :func:`with_titles` names the pages again.
    """
    parts = partitions or default_partitions(pages.sparkSession)
    # Spread by a hash first, so that no task gets more pages than others.
    placed = pages.select("title", "links").repartition(parts, "title")
    pages = stored(placed.select(F.monotonically_increasing_id().alias("number"), "title", "links"), "numbered-pages")
    names = pages.select("number", "title")
    links = link_edges(pages.select(F.col("number").alias("title"), "links"))
    found = links.join(names, F.col("dst") == F.col("title")).select("src", F.col("number").alias("dst"), "out_degree")
    # Partitioned by its source alone, a link's repeats are counted where they lie.
    edges = stored(found, "numbered-links").repartition(parts, "src").groupBy("src", "dst", "out_degree")
    edges = edges.agg(F.count(F.lit(1)).cast("int").alias("multiplicity")).sortWithinPartitions("src")
    titles = names.select(F.col("number").alias("title")).repartition(parts, "title").sortWithinPartitions("title")
    return RankGraph(materialize(titles), materialize(edges), parts, pages.select("title", "links")), names


def with_numbers(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of pages with the page's number as their ``title``."""
    others = [c for c in ranks.columns if c != "title"]
    return ranks.join(names, "title").select(F.col("number").alias("title"), *others)


def with_titles(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of numbered pages with the page's name as their ``title`` again."""
    others = [c for c in ranks.columns if c != "title"]
    return ranks.withColumnRenamed("title", "number").join(names, "number").select("title", *others)


def receive(graph: RankGraph, ranks: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """``(title, inbound)``: what each page receives when ``ranks`` are sent along the links.

    ``pages`` may stand in for the graph's titles, to keep columns of its own; it must hold every title.
    """
    # Both sides are hash-partitioned and sorted on the key: a merge join
    # needs no exchange and no sort, while broadcasting would ship every
    # edge to every task in every round.
    edges = graph.edges.hint("merge")
    sent = edges.join(ranks, edges["src"] == ranks["title"]).select(
        edges["dst"],
        ((ranks["rank"] / edges["out_degree"]) * edges["multiplicity"]).alias("contribution"),
    )
    return attach_inbound(graph.titles if pages is None else pages, inbound_sums(sent))


def spread(graph: RankGraph, ranks: DataFrame, damping: float) -> DataFrame:
    """One round from the previous ``(title, rank)``: the next ``(title, rank)``."""
    return damped_ranks(receive(graph, ranks), damping)


def first_round(records: DataFrame, n: int, titles: DataFrame, damping: float) -> DataFrame:
    """Round 1 from the uncollapsed records, every record sending ``1/N``."""
    received = inbound_sums(link_contributions(link_edges(records), n))
    return damped_ranks(attach_inbound(titles, received), damping)


def iterate(
    graph: RankGraph,
    ranks: DataFrame,
    damping: float,
    rounds: range,
    checkpoint_every: int = 5,
    reliable: bool = True,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, ranks after round k)`` for each ``k`` in ``rounds``.

    The frames are lazy; every ``checkpoint_every`` rounds the ranks are
    materialised so the plan stays short.
    """
    for k in rounds:
        ranks = spread(graph, ranks, damping)
        if checkpoint_every and k % checkpoint_every == 0 and k != rounds[-1]:
            ranks = materialize(ranks, reliable)
        yield k, ranks


def rank_records(
    records: DataFrame,
    n: int,
    iterations: int = 10,
    damping: float = 0.85,
    partitions: int | None = None,
    checkpoint_every: int = 5,
    reliable: bool = True,
    on_round: Callable[[int, DataFrame], DataFrame | None] | None = None,
) -> tuple[DataFrame, RankGraph]:
    """Rank every page of the records: ``(title, rank)`` after ``iterations``.

    ``on_round(k, ranks)`` sees each round's ranks and may return a
    materialised replacement (for instance the ranks it wrote out), which
    the next round then starts from. Returns the ranks and the prepared
    graph, whose collapsed pages the caller may want as well.
    """
    pages = collapse_duplicate_titles(records)
    graph = prepare_graph(pages, partitions, reliable)
    if iterations <= 0:
        return graph.titles.select("title", F.lit(initial_rank(n)).alias("rank")), graph
    ranks = first_round(records, n, graph.titles, damping)
    if on_round is not None:
        ranks = on_round(1, ranks) or ranks
    if iterations > 1 and checkpoint_every == 1:
        ranks = materialize(ranks, reliable)
    for k in range(2, iterations + 1):
        ranks = spread(graph, ranks, damping)
        replaced = on_round(k, ranks) if on_round is not None else None
        if replaced is not None:
            ranks = replaced
        elif checkpoint_every and k % checkpoint_every == 0 and k != iterations:
            ranks = materialize(ranks, reliable)
    return ranks, graph


def rank_by_number(records: DataFrame, n: int, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """What :func:`rank_records` returns as ranks, with rounds over the numbered graph."""
    graph, names = number_graph(collapse_duplicate_titles(records))
    ranks = materialize(with_numbers(first_round(records, n, names.select("title"), damping), names))
    for _, ranks in iterate(graph, ranks, damping, range(2, iterations + 1)):
        pass
    return with_titles(ranks, names)


def continue_ranks(
    pages: DataFrame,
    ranks: DataFrame,
    rounds: int,
    damping: float = 0.85,
    partitions: int | None = None,
    checkpoint_every: int = 5,
    reliable: bool = True,
) -> DataFrame:
    """Run ``rounds`` more rounds from existing ranks over collapsed pages.

    ``pages`` are ``(title, links)`` with unique titles; ``ranks`` are the
    current ``(title, rank)`` of those pages.
    """
    if rounds <= 0:
        return ranks.select("title", "rank")
    graph = prepare_graph(pages, partitions, reliable)
    current = ranks.select("title", "rank")
    for _, current in iterate(graph, current, damping, range(1, rounds + 1), checkpoint_every, reliable):
        pass
    return current


def rank_step(records: DataFrame, n: int, damping: float = 0.85) -> DataFrame:
    """One round from the initial state: ``(title, rank, links)`` for round 2.

    Every record sends ``1/N``; the links returned are the collapsed lists
    that later rounds use.
    """
    pages = collapse_duplicate_titles(records)
    received = inbound_sums(link_contributions(link_edges(records), n))
    return damped_ranks(attach_inbound(pages, received), damping)
