"""Sketches within their allowed errors, on made-up links and ranks."""

from linkrank.operators.sketches import RANK_QUANTILES, approx_distinct_targets, approx_rank_quantiles, heavy_targets


def test_distinct_targets_are_close(spark):
    edges = spark.range(60_000).selectExpr("'s' AS src", "concat('T', id % 20000) AS dst", "1 AS out_degree")
    assert abs(approx_distinct_targets(edges).first()["targets"] / 20_000 - 1) <= 0.03


def test_heavy_targets_are_all_found(spark):
    # H<k> gets ten times k links, 12,250 in all; five thousand other targets get one each.
    edges = spark.range(50).selectExpr("explode(array_repeat(concat('H', id), int(id * 10))) AS dst")
    edges = edges.unionByName(spark.range(5000).selectExpr("concat('L', id) AS dst"))
    total = 12_250 + 5000
    want = {f"H{k}": k * 10 for k in range(50) if k * 10 >= 0.01 * total}
    assert {r.target: r.links for r in heavy_targets(edges, 0.01).collect()} == want


def test_quantiles_stand_near_their_places(spark):
    ranks = spark.range(10_000).selectExpr("concat('P', id) AS title", "double((id * 7919) % 10000) AS rank")
    got = {r.q: r["rank"] for r in approx_rank_quantiles(ranks).collect()}
    assert set(got) == set(RANK_QUANTILES)
    assert all(abs(rank - q * 10_000) <= 2 for q, rank in got.items())
