"""Ranks of generated small graphs against the plain-Python rule."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from helpers import lines_frame, page_line
from linkrank.operators.extract import build_link_graph, page_count
from linkrank.operators.rank import base_of, continue_ranks, rank_records, rank_step

TITLES = ["A", "B", "C", "D", "E"]
TARGETS = TITLES + ["", "Gone", "a", "A|x"]

record = st.tuples(st.sampled_from(TITLES), st.lists(st.sampled_from(TARGETS), max_size=6))
noise = st.sampled_from(["", "   ", "<siteinfo/>", "<title></title>"])
corpus = st.lists(st.one_of(record, noise), min_size=1, max_size=9)


def as_lines(items):
    lines = []
    for item in items:
        if isinstance(item, str):
            lines.append(item)
        else:
            title, links = item
            lines.append(page_line(title, " ".join(f"[[{t}]]" for t in links)))
    return lines


def spark_ranks(spark, lines, rounds, damping=0.85, partitions=None):
    frame = lines_frame(spark, lines)
    n = page_count(frame)
    ranks, _ = rank_records(build_link_graph(frame), n, rounds, damping, partitions)
    return {r["title"]: r["rank"] for r in ranks.collect()}


SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(corpus, st.sampled_from([1, 2, 3, 7]))
def test_matches_the_rule(spark, items, rounds):
    lines = as_lines(items)
    got = spark_ranks(spark, lines, rounds)
    want = brute.ranks_after(lines, rounds)
    assert sorted(got) == sorted(want)
    for title, rank in want.items():
        assert got[title] == pytest.approx(rank, rel=1e-12, abs=1e-12)
        assert got[title] >= base_of(0.85) - 1e-12


@SETTINGS
@given(corpus)
def test_partition_count_and_line_order_do_not_matter(spark, items):
    lines = as_lines(items)
    one = spark_ranks(spark, lines, 4, partitions=1)
    many = spark_ranks(spark, lines[::-1], 4, partitions=5)
    assert sorted(one) == sorted(many)
    for title in one:
        assert one[title] == pytest.approx(many[title], rel=1e-12)


@pytest.mark.parametrize("rounds", [1, 3, 10])
def test_total_rank_on_a_closed_graph(spark, rounds):
    # Every page links only to pages, no titles repeat and no line is noise.
    lines = [page_line("A", "[[B]] [[C]]"), page_line("B", "[[C]]"), page_line("C", "[[A]] [[B]]")]
    got = spark_ranks(spark, lines, rounds)
    v, n, d = 3, 3, 0.85
    assert sum(got.values()) == pytest.approx(v * (1 - d**rounds) + d**rounds * v / n, rel=1e-12)


def test_other_damping_and_more_rounds(spark):
    lines = as_lines([("A", ["B", "C"]), ("B", ["C", ""]), ("C", ["A"]), ("D", ["C", "Gone"])])
    got = spark_ranks(spark, lines, 20, damping=0.9)
    want = brute.ranks_after(lines, 20, damping=0.9)
    for title, rank in want.items():
        assert got[title] == pytest.approx(rank, rel=1e-12)
    assert got["D"] == pytest.approx(0.1)


def test_four_rounds_then_six_more_equal_ten(spark):
    lines = as_lines([("A", ["B", "B", "D"]), ("A", []), ("B", ["C"]), ("C", ["A", "Gone"]), ("D", [])])
    frame = lines_frame(spark, lines)
    n = page_count(frame)
    four, graph = rank_records(build_link_graph(frame), n, 4)
    ten = continue_ranks(graph.pages, four, 6)
    want = brute.ranks_after(lines, 10)
    got = {r["title"]: r["rank"] for r in ten.collect()}
    for title, rank in want.items():
        assert got[title] == pytest.approx(rank, rel=1e-12)


def test_rank_step_gives_round_one_with_collapsed_links(spark):
    lines = as_lines([("A", ["B"]), ("A", ["C"]), ("B", ["A"]), ("C", ["A"])])
    frame = lines_frame(spark, lines)
    rows = {r["title"]: r for r in rank_step(build_link_graph(frame), page_count(frame)).collect()}
    want = brute.ranks_after(lines, 1)
    assert rows["A"]["links"] == ["C"]
    for title, rank in want.items():
        assert rows[title]["rank"] == pytest.approx(rank, rel=1e-12)
