"""Reports over the extracted graph and the final ranks.

All are aggregations with partial (per-task) combining, so a target linked
from most pages, a title repeated on a tenth of all lines, or a namespace
holding most pages each cost one row per task in the shuffle. Distinct
counts are planned by Spark as a two-level aggregation keyed first on the
pair, which spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.markup import (
    cleaned_target,
    is_counted_line,
    namespace_prefix_of,
    out_degree_of,
    title_matches,
)
from linkrank.operators.extract import line_problem
from linkrank.operators.graph import dangling_pages, link_edges, orphan_pages, resolve_links
from linkrank.operators.order import top_per_group
from linkrank.operators.rank import RankGraph


def duplicate_titles(records: DataFrame) -> DataFrame:
    """Titles held by two or more records, with how many distinct lists."""
    per_title = records.groupBy("title").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("links").alias("link_lists")
    )
    return per_title.where(F.col("records") >= 2)


def _pairs(pages: DataFrame) -> DataFrame:
    """``(src, dst, occurrences)`` per linked pair of the collapsed lists."""
    edges = link_edges(pages)
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences"))


def in_degrees(pages: DataFrame) -> DataFrame:
    """``(title, in_links, in_pages)`` for every page, zeros included."""
    per_target = _pairs(pages).groupBy("dst").agg(
        F.sum("occurrences").alias("in_links"), F.count(F.lit(1)).alias("in_pages")
    )
    joined = pages.select("title").join(per_target, F.col("title") == F.col("dst"), "left")
    return joined.select(
        "title",
        F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
        F.coalesce("in_pages", F.lit(0)).cast("long").alias("in_pages"),
    )


def in_degree_distribution(pages: DataFrame) -> DataFrame:
    """How many pages have each number of inbound link occurrences."""
    return in_degrees(pages).groupBy("in_links").agg(F.count(F.lit(1)).alias("pages"))


def out_degree_distribution(pages: DataFrame) -> DataFrame:
    """How many pages have each out-degree of their collapsed list."""
    degrees = pages.select(out_degree_of("links").alias("out_degree"))
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("pages"))


def _numbered_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with an int ``position``.

    A per-task top-k and a merge; the window sees at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *df.columns)


def largest_pages(pages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages with the most link slots: the ones that skew a round."""
    sized = pages.select(
        "title",
        out_degree_of("links").alias("out_degree"),
        F.size("links").cast("int").alias("link_count"),
    )
    return _numbered_top(sized, [F.desc("out_degree"), F.asc("title")], k)


def _flag_pages(candidates: DataFrame, key: str, titles: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` is exactly some title.

    ``candidates`` is small and bounded (a top-k); it is broadcast to find
    its matches among all titles, then joined back.
    """
    keys = F.broadcast(candidates.select(key).distinct())
    matched = titles.select("title").distinct().join(keys, F.col("title") == F.col(key))
    matched = matched.select(F.col(key).alias("_hit"))
    joined = candidates.join(matched, candidates[key] == matched["_hit"], "left")
    return joined.select(*candidates.columns, matched["_hit"].isNotNull().alias(flag))


def hub_targets(edges: DataFrame, titles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most linked targets, page or not, with their link counts."""
    counts = edges.groupBy(F.col("dst").alias("target")).agg(F.count(F.lit(1)).alias("links"))
    top = _numbered_top(counts, [F.desc("links"), F.asc("target")], k)
    flagged = _flag_pages(top, "target", titles, "is_page")
    return flagged.select(F.col("position").cast("int"), "target", "links", "is_page")


def missing_link_targets(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """Wanted pages: targets no record has as title, with links and senders."""
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("occurrences"))
    per_target = per_pair.groupBy("dst").agg(
        F.sum("occurrences").alias("links"), F.count(F.lit(1)).alias("pages")
    )
    missing = per_target.join(titles, per_target["dst"] == titles["title"], "left_anti")
    return missing.select(F.col("dst").alias("target"), "links", "pages")


def near_miss_targets(missing: DataFrame, titles: DataFrame) -> DataFrame:
    """Missing targets that reach a page after light cleanup.

    A report of what literal matching loses; ranking stays literal.
    """
    cleaned = missing.select("target", cleaned_target("target").alias("candidate"), "links")
    cleaned = cleaned.where(F.col("candidate") != F.col("target"))
    return resolve_candidates(cleaned, titles)


def resolve_candidates(cleaned: DataFrame, titles: DataFrame) -> DataFrame:
    hits = cleaned.join(titles, cleaned["candidate"] == titles["title"], "left_semi")
    return hits.select("target", "candidate", "links")


def self_links(pages: DataFrame) -> DataFrame:
    """Pages whose collapsed list holds their own title, and how often.

    Row-local: each list is scanned in place, no shuffle.
    """
    own = F.size(F.filter("links", lambda x: x == F.col("title"))).cast("long")
    counted = pages.select("title", own.alias("self_links"))
    return counted.where(F.col("self_links") > 0)


def reciprocal_links(pages: DataFrame) -> DataFrame:
    """Unordered pairs of distinct pages that link to each other."""
    edges = link_edges(pages).where(F.col("src") != F.col("dst"))
    forward = F.col("src") < F.col("dst")
    both = edges.groupBy(F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b")).agg(
        F.bool_or(forward).alias("there"), F.bool_or(~forward).alias("back")
    )
    return both.where("there AND back").select("page_a", "page_b")


def category_members(pages: DataFrame, prefix: str = "Category:") -> DataFrame:
    """``(category, members, is_page)`` per distinct category link value."""
    links = pages.select("title", F.explode("links").alias("category"))
    links = links.where(F.col("category").startswith(prefix)).distinct()
    members = links.groupBy("category").agg(F.count(F.lit(1)).alias("members"))
    titles = pages.select(F.col("title").alias("_page"))
    joined = members.join(titles, members["category"] == titles["_page"], "left")
    return joined.select("category", "members", F.col("_page").isNotNull().alias("is_page"))


def saved_state_drift(saved_titles: DataFrame, dump_titles: DataFrame) -> DataFrame:
    """Titles only in the saved state (``gone``) or only in the dump (``new``).

    One aggregation over both title lists instead of two anti joins.
    """
    tagged = saved_titles.select("title", F.lit(1).alias("saved"), F.lit(0).alias("dumped"))
    tagged = tagged.unionByName(
        dump_titles.select("title", F.lit(0).alias("saved"), F.lit(1).alias("dumped"))
    )
    seen = tagged.groupBy("title").agg(F.max("saved").alias("saved"), F.max("dumped").alias("dumped"))
    one_side = seen.where(F.col("saved") + F.col("dumped") == F.lit(1))
    status = F.when(F.col("saved") == F.lit(1), F.lit("gone")).otherwise(F.lit("new"))
    return one_side.select("title", status.alias("status"))


def dump_file_report(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, counted lines, records, flagged lines, titles. Titles are matched once a line."""
    matched = lines.select("dump_file", "line", title_matches("line").alias("titles"))
    title = F.try_element_at("titles", F.lit(-1))
    judged = matched.select(
        "dump_file",
        is_counted_line("line").alias("counted"),
        F.when(title != F.lit(""), title).alias("title"),
        line_problem("line", F.col("titles")).alias("problem"),
    )
    return judged.groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("counted").alias("counted"),
        F.count("title").alias("records"),
        F.count("problem").alias("flagged"),
        F.count_distinct("title").alias("titles"),
    )


def namespace_of(titles: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``ns_id``: the namespace each title belongs to.

    A title is in the namespace whose non-empty prefix followed by ':'
    begins it, case-sensitively, and otherwise in namespace 0. A left join on
    the text before the first ':'; Spark broadcasts the namespace list when
    its size allows, and otherwise splits the task of a prefix most titles share.
    """
    named = namespaces.where(F.col("prefix") != F.lit("")).select(
        F.col("ns_id").alias("_ns"), F.col("prefix").alias("_prefix")
    )
    keyed = titles.withColumn("_key", namespace_prefix_of("title"))
    joined = keyed.join(named, keyed["_key"] == named["_prefix"], "left")
    return joined.select(*titles.columns, F.coalesce("_ns", F.lit(0).cast("long")).alias("ns_id"))


def ranks_by_namespace(ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Pages, total rank, best rank and best page per namespace."""
    tagged = namespace_of(ranks, namespaces)
    best = F.min_by("title", F.struct((-F.col("rank")).alias("r"), F.col("title").alias("t")))
    per_ns = tagged.groupBy("ns_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
        best.alias("top_title"),
    )
    names = namespaces.select(F.col("ns_id").alias("_id"), "prefix")
    joined = per_ns.join(names, per_ns["ns_id"] == names["_id"], "left")
    return joined.select(
        "ns_id",
        F.coalesce("prefix", F.lit("")).alias("prefix"),
        "pages",
        "total_rank",
        "max_rank",
        "top_title",
    )


def top_ranks_per_namespace(ranks: DataFrame, namespaces: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best pages of each namespace with their place in it."""
    tagged = namespace_of(ranks, namespaces).select("ns_id", "title", "rank")
    best = top_per_group(tagged, "ns_id", k)
    return best.select("ns_id", F.col("position").cast("int"), "title", "rank")


def namespace_link_matrix(resolved: DataFrame, namespaces: DataFrame) -> DataFrame:
    """``(source_ns, target_ns, links)`` for every ordered pair of namespaces.

    Counts resolved link occurrences, 0 where there are none. The report has
    one row per pair, so its size is the square of the namespace list.
    """
    sources = namespace_of(resolved.select(F.col("src").alias("title"), "dst"), namespaces)
    both = namespace_of(
        sources.select(F.col("dst").alias("title"), F.col("ns_id").alias("source_ns")), namespaces
    )
    counted = both.groupBy("source_ns", F.col("ns_id").alias("target_ns")).agg(
        F.count(F.lit(1)).alias("links")
    )
    listed = namespaces.agg(F.collect_set("ns_id").alias("ids"))
    pairs = listed.select(F.explode("ids").alias("source_ns"), "ids").select(
        "source_ns", F.explode("ids").alias("target_ns"), F.lit(0).cast("long").alias("links")
    )
    return counted.unionByName(pairs).groupBy("source_ns", "target_ns").agg(F.sum("links").alias("links"))


def lost_rank_by_namespace(graph: RankGraph, ranks: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Per namespace, the rank its pages send along links to missing pages.

    ``ranks`` are what the pages hold before the round looked at. A page sends
    an equal share along each link slot; amounts are taken before damping.
    """
    found = graph.edges.groupBy("src").agg(F.sum("multiplicity").alias("found"))
    written = graph.pages.select(
        "title",
        out_degree_of("links").alias("out_degree"),
        F.size(F.filter("links", lambda x: x != F.lit(""))).alias("written"),
    )
    sending = written.join(ranks, "title").join(found, F.col("title") == F.col("src"), "left")
    missing = F.col("written") - F.coalesce("found", F.lit(0))
    lost = F.when(F.col("out_degree") > 0, F.col("rank") * missing / F.col("out_degree")).otherwise(0.0)
    tagged = namespace_of(sending.select("title", "rank", lost.alias("lost")), namespaces)
    per_ns = tagged.groupBy("ns_id").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank"), F.sum("lost").alias("lost_rank")
    )
    return per_ns.join(namespaces.select("ns_id", "prefix"), "ns_id", "left").select(
        "ns_id",
        F.coalesce("prefix", F.lit("")).alias("prefix"),
        "pages",
        "rank",
        "lost_rank",
        (F.col("lost_rank") / F.col("rank")).alias("lost_share"),
    )


def rank_distribution(ranks: DataFrame, base: float = 0.15) -> DataFrame:
    """Pages per doubling bucket above ``base``: ``floor(log2(rank / base))``."""
    bucket = F.floor(F.log2(F.col("rank") / F.lit(base))).cast("int")
    bucket = F.when(F.col("rank") == F.lit(base), F.lit(0)).otherwise(bucket)
    return ranks.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )


def graph_summary(lines: DataFrame, records: DataFrame, pages: DataFrame) -> DataFrame:
    """One row of corpus and graph counts for checking an extraction run.

    Counts of the same rows share one aggregate; they are stacked as ``(metric,
    value)`` rows and turned into one row, with no join between them.
    """
    edges = link_edges(records)
    resolved = resolve_links(edges, pages)
    parts = [
        lines.agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(is_counted_line("line")).alias("n")
        ),
        records.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("title").alias("pages"),
            F.sum(out_degree_of("links")).cast("long").alias("link_slots"),
        ),
        edges.agg(F.count(F.lit(1)).alias("edges")),
        resolved.agg(
            F.count(F.lit(1)).alias("resolved_edges"),
            F.count_if(F.col("src") == F.col("dst")).alias("self_edges"),
        ),
        dangling_pages(pages).agg(F.count(F.lit(1)).alias("dangling")),
        orphan_pages(pages).agg(F.count(F.lit(1)).alias("orphans")),
    ]
    stacked = None
    names: list[str] = []
    for part in parts:
        names += part.columns
        metrics = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in part.columns]
        rows = part.select(F.inline(F.array(*metrics)))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked.agg(
        *[F.max(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(m) for m in names]
    ).select(*[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in names])
