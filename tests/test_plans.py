"""Plan shape: no Python in the plans, pruned scans, one shuffle per round."""

import os

from helpers import lines_frame, page_line
from linkrank.operators.extract import build_link_graph, page_count
from linkrank.operators.graph import collapse_duplicate_titles
from linkrank.operators.rank import prepare_graph, rank_records, spread
from linkrank.plans import catalog
from linkrank.sources.dump import read_dump_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def small_lines(spark):
    lines = [page_line(t, " ".join(f"[[{x}]]" for x in "ABCD" if x != t)) for t in "ABCD"]
    return lines_frame(spark, lines)


def test_no_python_in_the_ranking_plans(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ("build_link_graph", "edge_multiplicity", "in_degrees", "rank_pages", "hub_targets"):
        text = plan_text(getattr(catalog, name)(spark, tables))
        assert not any(node in text for node in PYTHON_NODES), name


def test_scan_reads_only_the_line_column(spark, data_dir):
    lines = read_dump_lines(spark, os.path.join(data_dir, "sf0.001", "dump_lines.parquet"))
    plan = plan_text(build_link_graph(lines).select("title"))
    assert "ReadSchema: struct<line:string>" in plan


def test_a_round_shuffles_only_its_partial_sums(spark):
    # Tiny tables would be broadcast; with broadcasting off the plan is the
    # one a graph too large to broadcast gets.
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        lines = small_lines(spark)
        graph = prepare_graph(collapse_duplicate_titles(build_link_graph(lines)))
        start = graph.titles.selectExpr("title", "0.25D AS rank")
        plan = plan_text(spread(graph, start, 0.85))
    finally:
        spark.conf.set(key, before)
    # One exchange: the partial sums by target. Edges and titles stay in place.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" not in plan


def test_plan_stays_bounded_over_many_rounds(spark):
    lines = small_lines(spark)
    n = page_count(lines)
    records = build_link_graph(lines)
    ranks10, _ = rank_records(records, n, iterations=10, checkpoint_every=5)
    ranks50, _ = rank_records(records, n, iterations=50, checkpoint_every=5)
    size10 = len(ranks10._jdf.queryExecution().optimizedPlan().toString())
    size50 = len(ranks50._jdf.queryExecution().optimizedPlan().toString())
    assert size50 <= size10 * 1.5
    assert {r["title"] for r in ranks50.collect()} == set("ABCD")


def test_reports_do_shared_work_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    optimized = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized(catalog.dump_file_report(spark, tables)).count("<title>") == 1
    assert optimized(catalog.graph_summary(spark, tables)).count("LeftSemi") == 1
