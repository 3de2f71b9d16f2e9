"""Streaming jobs stopped and restarted from their checkpoints.

Dump lines land as Parquet files in two steps; each step runs the job to
the end of what has arrived, with the same checkpoint folder. The final
output must equal a batch run over all lines: no row lost, none repeated.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from helpers import page_line
from linkrank.streaming import jobs as J

# Made-up dump lines for the test; the last page of SECOND is deliberately cut off.
FIRST = [
    "<mediawiki>",
    page_line("A", "[[B]] [[C]] [[Later]]"),
    page_line("B", "[[C]]"),
    "",
    page_line("C", "[[A]] [[B]]"),
]
SECOND = [
    page_line("Later", "[[A]]"),
    "   ",
    page_line("B", ""),
    "<title>broken</title><text>no end",
    "</mediawiki>",
]


def land(folder, name, lines, start):
    table = pa.table(
        {
            "dump_file": pa.array(["wiki.xml"] * len(lines), pa.string()),
            "line_no": pa.array(range(start, start + len(lines)), pa.int64()),
            "line": pa.array(lines, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def run_twice(spark, out_dir, start_job):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(out_dir, "checkpoint")
    land(landing, "part-1.parquet", FIRST, 1)
    start_job(J.dump_line_stream(spark, landing), checkpoint)
    land(landing, "part-2.parquet", SECOND, len(FIRST) + 1)
    start_job(J.dump_line_stream(spark, landing), checkpoint)


def test_link_graph_appends_each_line_once(spark, out_dir):
    table = os.path.join(out_dir, "graph")
    run_twice(spark, out_dir, lambda lines, ckpt: J.stream_link_graph(lines, table, ckpt))
    rows = spark.read.schema(J.GRAPH_SCHEMA).parquet(table).collect()
    got = sorted((r["line_no"], r["title"], tuple(r["links"])) for r in rows)
    lines = FIRST + SECOND
    want = sorted(
        (i + 1, title, tuple(links))
        for i, line in enumerate(lines)
        for title, links in brute.records_of([line])
    )
    assert got == want


def test_page_count_state_survives_the_restart(spark, out_dir):
    table = os.path.join(out_dir, "count")
    run_twice(spark, out_dir, lambda lines, ckpt: J.stream_count_pages(lines, table, ckpt))
    assert spark.read.schema("n BIGINT").parquet(table).first()["n"] == brute.page_count(FIRST + SECOND)


def test_ranking_after_the_last_batch_equals_a_batch_run(spark, out_dir):
    out = os.path.join(out_dir, "ranks")
    run_twice(spark, out_dir, lambda lines, ckpt: J.stream_rank_refresh(lines, out, ckpt))
    got = {r["title"]: r["rank"] for r in J.published_ranking(spark, out).collect()}
    assert got == pytest.approx(brute.ranks_after(FIRST + SECOND, 10), rel=1e-12)


def test_wanted_pages_drop_targets_that_arrive_later(spark, out_dir):
    out = os.path.join(out_dir, "wanted")
    run_twice(spark, out_dir, lambda lines, ckpt: J.stream_wanted_pages(lines, out, ckpt))
    first = spark.read.parquet(os.path.join(out, "wanted", "batch=0")).collect()
    assert {r["target"] for r in first} == {"Later"}
    targets = {r["target"] for r in J.published_wanted(spark, out).collect()}
    assert targets == set()


def test_wanted_pages_count_a_sender_once_across_batches(spark, out_dir):
    # Made-up pages: A comes in every batch, with old and new links; one batch holds no page at all.
    batches = [
        [page_line("A", "[[X]] [[X]] [[Y]]"), page_line("B", "[[X]]")],
        [page_line("A", "[[X]] [[Z]]"), page_line("C", "[[Y]] [[D]]")],
        ["", "no page"],
        [page_line("A", "[[X]] [[Z]]"), page_line("D", "[[Y]]"), page_line("A", "[[Z]]")],
    ]
    landing, out = os.path.join(out_dir, "landing"), os.path.join(out_dir, "wanted")
    os.makedirs(landing)
    for k, lines in enumerate(batches):
        land(landing, f"part-{k}.parquet", lines, 10 * k)
        J.stream_wanted_pages(J.dump_line_stream(spark, landing), out, os.path.join(out_dir, "checkpoint"))
    got = {r["target"]: (r["links"], r["pages"]) for r in J.published_wanted(spark, out).collect()}
    assert got == {"X": (5, 2), "Y": (3, 3), "Z": (3, 1)}


def test_a_replayed_batch_counts_once(spark, out_dir):
    rows = [("wiki.xml", k, line) for k, line in enumerate(FIRST)]
    batch = spark.createDataFrame(rows, "dump_file string, line_no long, line string")
    for batch_id in (0, 0, 1, 1):
        wanted = J._merge_wanted(batch, batch_id, out_dir).collect()
        J._publish(spark, out_dir, batch_id)
    assert [tuple(r) for r in wanted] == [("Later", 2, 1)]
