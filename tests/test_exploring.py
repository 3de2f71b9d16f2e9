"""Redirects, start pages, changed dumps and hot link targets, on small made-up wikis."""

import math
import os
import re

import pytest

import brute
from helpers import lines_frame, page_line
from linkrank.operators.changes import dump_changes, ranking_movers
from linkrank.operators.extract import build_link_graph
from linkrank.operators.graph import collapse_duplicate_titles, edge_multiplicity, link_edges, resolve_links
from linkrank.operators.rank import prepare_graph, rank_records
from linkrank.operators.reach import click_distances, ranks_around
from linkrank.operators.redirects import follow_links, redirect_pages, redirect_targets
from linkrank.operators.reports import lost_rank_by_namespace, namespace_link_matrix
from linkrank.plans import jobs as J
from linkrank.session import stored


def text_page(title, text):
    return f'<title>{title}</title><text xml:space="preserve">{text}</text>'


def graph_of(spark, lines):
    return prepare_graph(collapse_duplicate_titles(build_link_graph(lines_frame(spark, lines))))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


CHAIN = [page_line(f"P{i}", f"[[P{i + 1}]] [[P{max(i - 2, 0)}]]") for i in range(12)] + [page_line("Island", "[[P3]]")]


def test_clicks_follow_the_shortest_way(spark):
    got = dict(rows(click_distances(graph_of(spark, CHAIN), "P4")))
    assert got == {"P4": 0, "P5": 1, "P2": 1, "P6": 2, "P3": 2, "P0": 2, "P7": 3, "P1": 3,
                   "P8": 4, "P9": 5, "P10": 6, "P11": 7, "Island": None}


def test_without_a_start_page_nothing_is_reached(spark):
    graph = graph_of(spark, CHAIN[:3])
    assert rows(click_distances(graph, "Nowhere")) == [("P0", None), ("P1", None), ("P2", None)]
    assert rows(ranks_around(graph, "Nowhere")) == []


def test_ranks_around_a_page_match_the_rule_done_by_hand(spark):
    lines = [page_line("A", "[[B]] [[B]] [[C]] [[Gone]]"), page_line("B", "[[A]]"), page_line("C", ""), page_line("D", "[[A]]")]
    links = brute.collapsed(brute.records_of(lines))
    ranks = {t: float(t == "A") for t in links}
    for _ in range(10):
        sums = dict.fromkeys(links, 0.0)
        for t, out in links.items():
            for x in out:
                if x in sums:
                    sums[x] += ranks[t] / brute.degree(out)
        ranks = {t: 0.85 * s + 0.15 * (t == "A") for t, s in sums.items()}
    got = dict(rows(ranks_around(graph_of(spark, lines), "A")))
    assert set(got) == {"A", "B", "C"}
    assert all(math.isclose(got[t], ranks[t], rel_tol=1e-12) for t in got)


REDIRECTS = [
    text_page("B", "#Redirect  [[C]] and [[A]]"),
    text_page("Lost", "#REDIRECT[[Gone|x]]"),
    text_page("Empty", "#redirect [[]]"),
    text_page("Late", "See #REDIRECT [[C]]"),
    text_page("C", "[[A]]"),
    text_page("A", "[[b|x]] [[C#part]] [[ lost ]] [[Late]] [[nobody]] [[]] [[B]]"),
    # The greater list wins, and it does not redirect.
    text_page("Twice", "#REDIRECT [[A]]"),
    text_page("Twice", "[[C]]"),
]


def test_redirects_keep_their_literal_target(spark):
    found = redirect_pages(lines_frame(spark, REDIRECTS))
    assert rows(found) == [("B", "C"), ("Empty", ""), ("Lost", "Gone|x")]
    ranks = spark.createDataFrame([(t, 1.0) for t in ("A", "B", "C", "Empty", "Lost")], "title STRING, rank DOUBLE")
    assert rows(redirect_targets(found, ranks)) == [("B", "C", True, 1.0), ("Empty", "", False, 1.0), ("Lost", "Gone|x", False, 1.0)]


def test_followed_links_end_where_a_reader_does(spark):
    lines = lines_frame(spark, REDIRECTS)
    records = build_link_graph(lines)
    got = follow_links(records, redirect_pages(lines), records.select("title").distinct())
    lists = dict(r for r in rows(got) if r[0] != "Twice")
    assert lists["A"] == ["C", "C", "Lost", "Late", "nobody", "", "C"]
    assert lists["Empty"] == [""] and lists["Lost"] == ["Gone|x"] and lists["B"] == ["C", "A"]
    assert got.count() == len(REDIRECTS)


def test_changes_between_dumps(spark):
    def pages(**links):
        data = [(t, v) for t, v in links.items()]
        return spark.createDataFrame(data, "title STRING, links ARRAY<STRING>")

    old = pages(Same=["A", "", "B"], Moved=["A", "A", "B"], Old=["A", "A"], Bare=[])
    new = pages(Same=["B", "A"], Moved=["B", "A", "C"], New=[""], Bare=["X"])
    want = [("Bare", "relinked", 1, 0), ("Moved", "relinked", 1, 1), ("New", "new", 0, 0), ("Old", "gone", 0, 2)]
    assert rows(dump_changes(old, new)) == want
    swap = {"new": "gone", "gone": "new", "relinked": "relinked"}
    assert rows(dump_changes(new, old)) == sorted(((t, swap[s], r, a) for t, s, a, r in want), key=repr)


def test_movers_are_numbered_in_each_direction(spark):
    schema = "title STRING, rank DOUBLE"
    saved = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 1.0), ("e", 1.0), ("x", 1.0)], schema)
    fresh = spark.createDataFrame([("a", 2.0), ("b", 4.0), ("c", 2.0), ("d", 0.5), ("e", 1.0000001), ("y", 1.0)], schema)
    got = {r["title"]: (r["change"], r["direction"], r["position"]) for r in ranking_movers(saved, fresh).collect()}
    assert got == {"b": (3.0, "up", 1), "a": (1.0, "up", 2), "c": (1.0, "up", 3), "d": (-0.5, "down", 1), "e": (0.0, "same", 1)}


NAMES = [(0, "", True), (14, "Category", False), (6, "File", False)]


def test_links_between_namespaces(spark):
    names = spark.createDataFrame(NAMES, "ns_id BIGINT, prefix STRING, is_content BOOLEAN")
    lines = [page_line("A", "[[Category:X]] [[Category:X]] [[A]]"), page_line("Category:X", "[[A]] [[Gone]]")]
    records = build_link_graph(lines_frame(spark, lines))
    got = rows(namespace_link_matrix(resolve_links(link_edges(records), records), names))
    counted = {r[:2]: r[2] for r in got}
    assert len(got) == 9
    assert {k: v for k, v in counted.items() if v} == {(0, 14): 2, (0, 0): 1, (14, 0): 1}


def test_lost_rank_counts_links_to_missing_pages(spark):
    names = spark.createDataFrame(NAMES, "ns_id BIGINT, prefix STRING, is_content BOOLEAN")
    lines = [page_line("A", "[[Gone]] [[]] [[B]] [[Gone]]"), page_line("B", ""), page_line("File:C", "[[Gone]]")]
    graph = graph_of(spark, lines)
    ranks = graph.titles.selectExpr("title", "2.0D AS rank")
    assert rows(lost_rank_by_namespace(graph, ranks, names)) == [(0, "", 2, 4.0, 1.0, 0.25), (6, "File", 1, 2.0, 2.0, 1.0)]


def test_a_later_dump_settles_from_earlier_ranks(spark):
    earlier = CHAIN
    later = CHAIN[:9] + [page_line("Fresh", "[[P0]] [[P8]]")]
    settled, _ = brute.converged(later, 1e-13, 1000)
    before = brute.ranks_after(earlier, 10)
    got = J.rank_later_dump(spark, lines_frame(spark, earlier), lines_frame(spark, later)).collect()
    assert {r["title"] for r in got} == set(settled)
    for r in got:
        assert math.isclose(r["rank"], settled[r["title"]], rel_tol=1e-5)
        old = before.get(r["title"])
        assert (r["previous_rank"] is None) == (old is None)
        assert old is None or math.isclose(r["previous_rank"], old, rel_tol=1e-9)


def test_text_files_are_ranked_from_paths_alone(spark, out_dir):
    # Line breaks of all three kinds; U+2028 ends no line.
    files = {"one.xml": CHAIN[:5], "two.xml": CHAIN[5:9] + ["", " "], "deep/three.xml": CHAIN[9:]}
    for (name, lines), end in zip(files.items(), ("\n", "\r\n", "\r")):
        path = f"{out_dir}/in/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + end for line in lines))
    paths = f"{out_dir}/in/{{one,two}}.xml,{out_dir}/in/deep"
    ranking = J.rank_text_dump(spark, paths, f"{out_dir}/out")
    want = brute.ranks_after([line for lines in files.values() for line in lines], 10)
    got = {r["title"]: r["rank"] for r in ranking.collect()}
    assert set(got) == set(want) and all(math.isclose(got[t], want[t], rel_tol=1e-9) for t in want)
    with pytest.raises(Exception, match="exists"):
        J.rank_text_dump(spark, paths, f"{out_dir}/out")


def test_links_to_a_hub_are_split_over_tasks(spark, without_broadcast):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k) for k in settings}
    pages = spark.range(0, 20000, 1, 8).selectExpr(
        "concat('page ', id) AS title", "array('page 0', concat('page ', id + 1)) AS links"
    )
    pages = stored(pages, "hub-pages")
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        resolved = edge_multiplicity(pages)
        assert len(resolved.collect()) == 39999
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert re.search(r"SortMergeJoin\(skew=true\)", plan)
