"""Namespace reports: both join paths, and the per-group limit."""

from helpers import lines_frame, page_line
from linkrank.operators.reports import namespace_of, near_miss_targets, top_ranks_per_namespace
from linkrank.plans.jobs import quarantine_lines

NAMESPACES = [(0, "", True), (14, "Category", False), (6, "File", False), (4, "Project", False)]


def frames(spark):
    ranks = spark.createDataFrame(
        [
            ("Main page", 2.0),
            ("Category:All entries", 5.0),
            ("category:lower", 0.3),
            ("File:x.png", 0.2),
            ("Nowhere:thing", 0.4),
            ("Project:Scratchpad", 0.15),
            (":leading colon", 0.16),
        ],
        "title STRING, rank DOUBLE",
    )
    names = spark.createDataFrame(NAMESPACES, "ns_id BIGINT, prefix STRING, is_content BOOLEAN")
    return ranks, names


WANT = {
    "Main page": 0,
    "Category:All entries": 14,
    "category:lower": 0,
    "File:x.png": 6,
    "Nowhere:thing": 0,
    "Project:Scratchpad": 4,
    ":leading colon": 0,
}


def test_namespaces_by_broadcast(spark):
    ranks, names = frames(spark)
    got = {r["title"]: r["ns_id"] for r in namespace_of(ranks, names).collect()}
    assert got == WANT


def test_namespaces_by_shuffle_when_the_list_is_long(spark, without_broadcast):
    ranks, names = frames(spark)
    tagged = namespace_of(ranks, names)
    got = [(r["title"], r["ns_id"]) for r in tagged.collect()]
    assert len(got) == len(WANT)
    assert dict(got) == WANT


def test_top_per_namespace_limits_each_task_before_the_shuffle(spark):
    ranks, names = frames(spark)
    best = top_ranks_per_namespace(ranks, names, 1)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    got = {(r["ns_id"], r["title"]) for r in best.collect()}
    assert got == {(0, "Main page"), (14, "Category:All entries"), (6, "File:x.png"), (4, "Project:Scratchpad")}


def test_cleanup_capitalises_one_letter_by_one(spark):
    missing = spark.createDataFrame([("ᾳbc|x", 1), ("ßx#y", 1), (" abc", 1)], "target STRING, links BIGINT")
    titles = spark.createDataFrame([("ᾼbc",), ("ßx",), ("Abc",)], "title STRING")
    got = {r["candidate"] for r in near_miss_targets(missing, titles).collect()}
    assert got == {"ᾼbc", "ßx", "Abc"}


def test_quarantine_counts_reasons_beside_the_lines(spark, out_dir):
    # Lines broken on purpose for this test.
    lines = lines_frame(spark, [None, "", "  ", "", "<siteinfo/>", page_line("A", "")])
    assert quarantine_lines(spark, lines, f"{out_dir}/q").count() == 5
    counts = {r["reason"]: r["lines"] for r in spark.read.parquet(f"{out_dir}/q/reasons").collect()}
    assert counts == {"null": 1, "empty": 2, "blank": 1, "no_title": 1}
