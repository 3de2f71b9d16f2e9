"""Whole jobs over small dumps that the tests write themselves."""

import os

import pytest
from pyspark.errors import AnalysisException

import brute
from helpers import lines_frame, page_line
from linkrank.plans import jobs as J
from linkrank.sources import read_dump_text, read_ranks, write_ranks

# A made-up dump with a repeated title, a tab in a title and noise lines.
LINES = [
    "<mediawiki>",
    page_line("A", "[[B]] [[C]] [[B]]"),
    page_line("B", "[[C]] [[Gone]]"),
    page_line("C", "[[A]]"),
    page_line("D", "[[C]] [[]] [[A]]"),
    page_line("A", ""),
    page_line("E\tTab", "[[A]]"),
    page_line("F", ""),
    "   ",
    "",
    "</mediawiki>",
]


@pytest.fixture()
def dump(spark, out_dir):
    path = os.path.join(out_dir, "dump")
    lines_frame(spark, LINES).write.parquet(path)
    return path


def ranking_file_lines(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(path, part), encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return parts, lines


def test_rank_wiki_writes_one_sorted_tsv(spark, dump, out_dir):
    out = os.path.join(out_dir, "run")
    back = J.rank_wiki(spark, dump, out).orderBy("position").collect()
    want = brute.ranks_after(LINES, 10)
    order = sorted(want, key=lambda t: (-want[t], t))
    assert [r["title"] for r in back] == order
    assert [r["position"] for r in back] == list(range(1, len(order) + 1))
    parts, lines = ranking_file_lines(os.path.join(out, "ranks"))
    assert len(parts) == 1
    for line, title in zip(lines, order):
        name, rank = line.rsplit("\t", 1)
        assert name == title
        assert float(rank) == pytest.approx(want[title], rel=1e-12)


def test_existing_output_is_an_error_unless_overwritten(spark, dump, out_dir):
    out = os.path.join(out_dir, "run")
    J.rank_wiki(spark, dump, out, iterations=2)
    with pytest.raises(AnalysisException):
        J.rank_wiki(spark, dump, out, iterations=2)
    again = J.rank_wiki(spark, dump, out, iterations=3, mode="overwrite")
    want = brute.ranks_after(LINES, 3)
    got = {r["title"]: r["rank"] for r in again.collect()}
    assert got == pytest.approx(want, rel=1e-12)


def test_stop_and_restart_equals_an_uninterrupted_run(spark, dump, out_dir):
    got = J.rank_with_restart(spark, dump, os.path.join(out_dir, "run"), stop_after=4)
    want = brute.ranks_after(LINES, 10)
    assert {r["title"]: r["rank"] for r in got.collect()} == pytest.approx(want, rel=1e-12)


def test_history_keeps_every_round(spark, dump, out_dir):
    rows = J.rank_history(spark, dump, os.path.join(out_dir, "history"), iterations=4).collect()
    history = brute.ranks_by_round(LINES, 4)
    assert len(rows) == 4 * len(history[0])
    for r in rows:
        assert r["rank"] == pytest.approx(history[r["round"] - 1][r["title"]], rel=1e-12)


def test_round_totals(spark, dump):
    rows = sorted(J.round_totals(spark, dump, iterations=3).collect())
    history = brute.ranks_by_round(LINES, 3)
    n = brute.page_count(LINES)
    before = {t: 1.0 / n for t in history[0]}
    for row, ranks in zip(rows, history):
        assert row["pages"] == len(ranks)
        assert row["total_rank"] == pytest.approx(sum(ranks.values()), rel=1e-12)
        change = max(abs(ranks[t] - before[t]) for t in ranks)
        assert row["max_change"] == pytest.approx(change, rel=1e-9)
        before = ranks


def test_convergence_stops_at_the_first_settled_round(spark, dump):
    rows = J.rank_to_convergence(spark, dump, tolerance=1e-6).collect()
    want, k = brute.converged(LINES, tolerance=1e-6)
    assert {r["rounds"] for r in rows} == {k}
    assert {r["title"]: r["rank"] for r in rows} == pytest.approx(want, rel=1e-9)


def test_warm_start_reaches_the_same_fixed_point(spark, dump, out_dir):
    cold = {r["title"]: r["rank"] for r in J.rank_to_convergence(spark, dump, tolerance=1e-9).collect()}
    saved = os.path.join(out_dir, "saved")
    # An older state: C is missing, a deleted page Old is present, A starts near its fixed point.
    rows = [("A", cold["A"] + 0.01, ["B"], 6), ("B", 0.4, ["C"], 6), ("Old", 3.0, ["A"], 6)]
    spark.createDataFrame(rows, "title STRING, rank DOUBLE, links ARRAY<STRING>, round INT").write.parquet(saved)
    warm = J.warm_start_ranks(spark, dump, saved, tolerance=1e-9).collect()
    assert {r["title"] for r in warm} == set(cold)
    assert {r["title"] for r in warm if r["warm"]} == {"A", "B"}
    for r in warm:
        assert r["rank"] == pytest.approx(cold[r["title"]], abs=1e-7)


@pytest.mark.parametrize("job", ["rank_to_convergence", "rank_later_dump", "warm_start_ranks"])
def test_settling_rounds_move_numbers_for_titles(spark, dump, out_dir, monkeypatch, job):
    seen, settle = [], J._settle

    def watched(graph, previous, ranks, *rest):
        seen.append({t for frame in (graph.edges, graph.titles, previous, ranks) for _, t in frame.dtypes})
        return settle(graph, previous, ranks, *rest)

    monkeypatch.setattr(J, "_settle", watched)
    saved = os.path.join(out_dir, "saved")
    row = [("A", 0.5, ["B"], 6)]
    spark.createDataFrame(row, "title STRING, rank DOUBLE, links ARRAY<STRING>, round INT").write.parquet(saved)
    others = {"rank_later_dump": [dump], "warm_start_ranks": [saved]}.get(job, [])
    rows = getattr(J, job)(spark, dump, *others).collect()
    assert {r["title"] for r in rows} == {"A", "B", "C", "D", "E\tTab", "F"}
    assert seen and "string" not in seen[0]


def test_resume_from_saved_state_runs_the_remaining_rounds(spark, out_dir):
    saved = os.path.join(out_dir, "saved")
    rows = [("A", 0.5, ["B", "Gone"], 7), ("B", 0.2, ["A"], 7), ("B", 0.2, ["A"], 7), ("C", 0.15, [], 7)]
    spark.createDataFrame(rows, "title STRING, rank DOUBLE, links ARRAY<STRING>, round INT").write.parquet(saved)
    got = {r["title"]: r["rank"] for r in J.resume_saved_state(spark, saved, os.path.join(out_dir, "o")).collect()}
    ranks = {"A": 0.5, "B": 0.2, "C": 0.15}
    for _ in range(3):
        ranks = {"A": 0.15 + 0.85 * ranks["B"], "B": 0.15 + 0.85 * ranks["A"] / 2, "C": 0.15}
    assert got == pytest.approx(ranks, rel=1e-12)


def test_saved_state_with_two_rows_for_a_title_is_refused(spark, out_dir):
    saved = os.path.join(out_dir, "saved")
    rows = [("A", 0.5, ["B"], 3), ("A", 0.6, ["B"], 3)]
    spark.createDataFrame(rows, "title STRING, rank DOUBLE, links ARRAY<STRING>, round INT").write.parquet(saved)
    with pytest.raises(ValueError):
        J.checked_saved_state(spark, saved)


def test_ranking_file_round_trip_over_many_parts(spark, out_dir):
    ranks = spark.createDataFrame(
        [(f"P{i}", float(i % 7)) for i in range(200)] + [("tab\there", 3.0)], "title STRING, rank DOUBLE"
    ).repartition(6)
    path = os.path.join(out_dir, "ranks")
    write_ranks(ranks, path, single_file=False)
    back = read_ranks(spark, path).orderBy("position").collect()
    want = sorted(ranks.collect(), key=lambda r: (-r["rank"], r["title"]))
    assert [(r["title"], r["rank"]) for r in back] == [(r["title"], r["rank"]) for r in want]
    assert [r["position"] for r in back] == list(range(1, 202))


def test_raw_xml_dump_files_read_with_line_numbers(spark, out_dir):
    folder = os.path.join(out_dir, "xml")
    os.makedirs(folder)
    for name, lines in {"a.xml": LINES[:6], "b.xml": LINES[6:]}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    rows = read_dump_text(spark, folder).collect()
    got = {(os.path.basename(r["dump_file"]), r["line_no"]): r["line"] for r in rows}
    want = {("a.xml", i + 1): line for i, line in enumerate(LINES[:6])}
    want.update({("b.xml", i + 1): line for i, line in enumerate(LINES[6:])})
    assert got == want
