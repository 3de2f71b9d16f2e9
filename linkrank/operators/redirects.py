"""Redirect pages, and links read the way readers follow them.

Ranking itself takes links literally. These operators tell what that costs
and rewrite the links of records so that aliases, sections and redirects lead
to the page a reader ends up on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import cleaned_target, redirect_of
from linkrank.operators.extract import build_link_graph
from linkrank.session import stored


def redirect_pages(lines: DataFrame) -> DataFrame:
    """``(title, target)`` of every page that redirects, targets as written.

    A repeated title counts by its collapsed (greatest) link list: the page
    redirects if a record with that list does.
    """
    records = build_link_graph(lines, keep=("line",)).select(
        "title", F.struct("links", redirect_of("line").alias("target")).alias("record")
    )
    # Lists compare first, and among equal lists a target beats none.
    pages = records.groupBy("title").agg(F.max("record").alias("record"))
    return pages.select("title", F.col("record.target").alias("target")).where(F.col("target").isNotNull())


def redirect_targets(redirects: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each redirect with its target, whether that is a page, and its own rank."""
    titles = ranks.select(F.col("title").alias("page"))
    known = redirects.join(titles, F.col("target") == F.col("page"), "left")
    flagged = known.select("title", "target", F.col("page").isNotNull().alias("is_page"))
    return flagged.join(ranks, "title").select("title", "target", "is_page", "rank")


def pages_meant(links: DataFrame, titles: DataFrame) -> DataFrame:
    """``(link, page)`` for links that name a page as written or after light cleanup."""
    exact = titles.select(F.col("title").alias("exact"))
    near = titles.select(F.col("title").alias("near"))
    tried = links.select("link", cleaned_target("link").alias("candidate"))
    found = tried.join(exact, F.col("link") == F.col("exact"), "left").join(
        near, F.col("candidate") == F.col("near"), "left"
    )
    page = F.coalesce("exact", "near")
    return found.select("link", page.alias("page")).where(F.col("page").isNotNull())


def follow_links(records: DataFrame, redirects: DataFrame, titles: DataFrame) -> DataFrame:
    """Records whose links lead where a reader would end up.

    Each link becomes the page it means, or that page's redirect target if it
    has one that is a page (one redirect only). Links that mean no page and
    empty links stay, and so does the order. Links are looked up once per
    distinct value; only values that change are joined back.
    """
    numbered = stored(records.select("title", "links", F.monotonically_increasing_id().alias("record")), "records")
    written = numbered.select(F.explode_outer("links").alias("link")).where(F.col("link") != F.lit(""))
    meant = pages_meant(written.distinct(), titles)
    ends = pages_meant(redirects.select(F.col("target").alias("link")).distinct(), titles)
    onward = redirects.join(ends, F.col("target") == F.col("link")).select(
        F.col("title").alias("via"), F.col("page").alias("end")
    )
    followed = meant.join(onward, F.col("page") == F.col("via"), "left").select(
        "link", F.coalesce("end", "page").alias("page")
    )
    changed = stored(followed.where(F.col("link") != F.col("page")), "followed-links")

    slots = numbered.where(F.size("links") > 0).select("record", "title", F.posexplode("links").alias("slot", "link"))
    rewritten = slots.join(changed, "link", "left").select(
        "record", "title", F.struct("slot", F.coalesce("page", "link").alias("link")).alias("entry")
    )
    # One group is one record's own list.
    lists = rewritten.groupBy("record", "title").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    linked = lists.select("title", F.transform("entries", lambda e: e["link"]).alias("links"))
    return linked.unionByName(numbered.where(F.size("links") == 0).select("title", "links"))
