import pytest

from helpers import EXPECTED, GRAPHS, lines_frame
from linkrank.operators.extract import build_link_graph, page_count
from linkrank.operators.rank import rank_records


@pytest.mark.parametrize("name", sorted(EXPECTED))
@pytest.mark.parametrize("rounds", [1, 2, 10])
def test_small_graph_ranks(spark, name, rounds):
    lines = lines_frame(spark, GRAPHS[name])
    n_expected, by_round = EXPECTED[name]
    n = page_count(lines)
    assert n == n_expected
    ranks, _ = rank_records(build_link_graph(lines), n, iterations=rounds)
    got = {r["title"]: r["rank"] for r in ranks.collect()}
    titles = ["A", "B", "C", "D"][: len(by_round[rounds])]
    assert sorted(got) == titles
    for t, want in zip(titles, by_round[rounds]):
        assert got[t] == pytest.approx(want, abs=1e-9)


def test_no_pages_gives_no_rows(spark):
    lines = lines_frame(spark, GRAPHS["none"])
    n = page_count(lines)
    assert n == 0
    ranks, _ = rank_records(build_link_graph(lines), n)
    assert ranks.count() == 0
