"""Runs stopped and resumed: from bucketed tables and from any round of a history."""

from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from helpers import GRAPHS, lines_frame
from linkrank.operators.rank import spread
from linkrank.plans import jobs, saved_runs


def ranks_of(df):
    return {r["title"]: pytest.approx(r["rank"], abs=1e-12) for r in df.collect()}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history") / "run")
    jobs.rank_history(spark, lines_frame(spark, GRAPHS["leaky"]), path)
    return path


def test_a_restart_moves_no_pages(spark, without_broadcast):
    name = f"run_{uuid4().hex}"
    lines = lines_frame(spark, GRAPHS["dups"])
    whole = jobs.rank_records(jobs.build_link_graph(lines), jobs.page_count(lines))[0]
    assert ranks_of(saved_runs.rank_in_two_runs(spark, lines, name)) == ranks_of(whole)
    graph, ranks, done = saved_runs.load_run(spark, name)
    assert done == 4
    plan = spread(graph, ranks, 0.85)._jdf.queryExecution().executedPlan().toString()
    # The one exchange carries the sums that pages receive.
    assert plan.count("Exchange hashpartitioning(dst") == plan.count("Exchange") == 1


def test_a_saved_run_is_not_replaced_by_accident(spark):
    name = f"run_{uuid4().hex}"
    lines = lines_frame(spark, GRAPHS["basic"])
    saved_runs.rank_in_two_runs(spark, lines, name, stop_after=1)
    with pytest.raises(AnalysisException):
        saved_runs.rank_in_two_runs(spark, lines, name, stop_after=1)


@pytest.mark.parametrize("after", [1, 4, 9])
def test_resuming_any_round_gives_the_same_history(spark, history, out_dir, after):
    resumed = jobs.resume_history(spark, history, f"{out_dir}/more", after)
    straight = jobs.read_history(spark, history)
    for k in range(after, 11):
        assert ranks_of(resumed.where(f"round = {k}")) == ranks_of(straight.where(f"round = {k}"))
    assert {r["round"] for r in resumed.select("round").distinct().collect()} == set(range(after, 11))


def test_a_history_resumes_only_from_its_rounds(spark, history, out_dir):
    with pytest.raises(ValueError, match="no round 11"):
        jobs.resume_history(spark, history, f"{out_dir}/more", 11)


def test_a_shorter_history_leaves_no_old_rounds(spark, out_dir):
    lines = lines_frame(spark, GRAPHS["basic"])
    jobs.rank_history(spark, lines, f"{out_dir}/h", iterations=4)
    with pytest.raises(AnalysisException):
        jobs.rank_history(spark, lines, f"{out_dir}/h", iterations=2)
    again = jobs.rank_history(spark, lines, f"{out_dir}/h", iterations=2, mode="overwrite")
    assert {r["round"] for r in again.collect()} == {1, 2}
