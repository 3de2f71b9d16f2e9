from helpers import lines_frame, page_line
from linkrank.operators.extract import build_link_graph
from linkrank.operators.graph import (
    collapse_duplicate_titles,
    dangling_pages,
    edge_multiplicity,
    link_edges,
    orphan_pages,
    out_degrees,
    record_titles,
    resolve_links,
)

LINES = [
    page_line("A", "[[B]] [[B]] [[A]] [[Nowhere]] [[]]"),
    page_line("A", ""),
    page_line("B", "[[]] [[C]]"),
    page_line("C", "[[]]"),
    page_line("D", "[[A]]"),
]


def records(spark):
    return build_link_graph(lines_frame(spark, LINES))


def test_degrees_count_slots_up_to_last_real_link(spark):
    got = sorted((r["title"], r["out_degree"]) for r in out_degrees(records(spark)).collect())
    assert got == [("A", 0), ("A", 4), ("B", 2), ("C", 0), ("D", 1)]


def test_edges_keep_repeats_self_links_and_missing_targets(spark):
    got = sorted(tuple(r) for r in link_edges(records(spark)).collect())
    assert got == [
        ("A", "A", 4),
        ("A", "B", 4),
        ("A", "B", 4),
        ("A", "Nowhere", 4),
        ("B", "C", 2),
        ("D", "A", 1),
    ]


def test_resolution_drops_missing_targets_after_degrees(spark):
    recs = records(spark)
    got = sorted(tuple(r) for r in resolve_links(link_edges(recs), record_titles(recs)).collect())
    assert ("A", "Nowhere", 4) not in got
    assert ("A", "B", 4) in got and len(got) == 5


def test_collapse_prefers_some_links_over_none(spark):
    got = {r["title"]: r["links"] for r in collapse_duplicate_titles(records(spark)).collect()}
    assert got["A"] == ["B", "B", "A", "Nowhere", ""]
    assert len(got) == 4


def test_collapse_picks_the_greatest_list_whatever_the_line_order(spark):
    lines = [page_line("A", "[[B]]"), page_line("A", "[[C]]"), page_line("A", "[[B]] [[Z]]")]
    for order in (lines, lines[::-1]):
        got = collapse_duplicate_titles(build_link_graph(lines_frame(spark, order))).collect()
        assert [(r["title"], r["links"]) for r in got] == [("A", ["C"])]


def test_multiplicity_merges_repeats(spark):
    pages = collapse_duplicate_titles(records(spark))
    got = sorted(tuple(r) for r in edge_multiplicity(pages).collect())
    assert got == [("A", "A", 1, 4), ("A", "B", 2, 4), ("B", "C", 1, 2), ("D", "A", 1, 1)]


def test_dangling_and_orphans(spark):
    pages = collapse_duplicate_titles(records(spark))
    assert sorted(r["title"] for r in dangling_pages(pages).collect()) == ["C"]
    assert sorted(r["title"] for r in orphan_pages(pages).collect()) == ["D"]
