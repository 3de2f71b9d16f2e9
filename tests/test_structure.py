"""Mutual reach, triangles and cores against plain Python, on random and hand-made link graphs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linkrank.operators import structure
from linkrank.operators.numbered import both_ways, number_pages
from linkrank.operators.structure import core_numbers, degree_ordered, mutual_reach_groups, neighbour_triangles, wedges


def pages_frame(spark, links):
    return spark.createDataFrame(sorted(links.items()), "title string, links array<string>")


def random_links(seed, pages, density):
    draw = random.Random(seed)
    titles = [f"P{k}" for k in range(pages)]
    links = {t: draw.choices(titles + ["Nowhere", ""], k=draw.randrange(density)) for t in titles}
    # One page that most pages link to, one that links to most, and one that nothing touches.
    for t in titles[: pages // 2]:
        links[t].append("P0")
    links["P1"] += titles[::2]
    links["Alone"] = ["Alone"]
    return links


def reached(links, start):
    seen, todo = {start}, [start]
    while todo:
        for t in links[todo.pop()]:
            if t in links and t not in seen:
                seen.add(t)
                todo.append(t)
    return seen


def neighbours_of(links):
    near = {t: set() for t in links}
    for t, targets in links.items():
        for u in targets:
            if u in links and u != t:
                near[t].add(u)
                near[u].add(t)
    return near


def expected_groups(links):
    reach = {t: reached(links, t) for t in links}
    groups = {t: [u for u in reach[t] if t in reach[u]] for t in links}
    return {(t, min(g), len(g)) for t, g in groups.items()}


def expected_cores(links):
    near, cores, k = neighbours_of(links), {}, 0
    while near:
        weak = [t for t, n in near.items() if len(n) <= k]
        if not weak:
            k += 1
        for t in weak:
            cores[t] = k
            for u in near.pop(t):
                near[u].discard(t)
    return cores


# A cycle far longer than the steps taken, with a way in and a way out.
CYCLE = {f"C{k}": [f"C{(k + 1) % 150}"] for k in range(150)} | {"In": ["C7", "In"], "Out": ["Missing"], "C9": ["C10", "Out"]}


@pytest.mark.parametrize("links", [random_links(1, 40, 3), random_links(2, 30, 2), CYCLE, {"A": []}], ids=["dense", "sparse", "cycle", "single"])
def test_groups_equal_plain_python(spark, links):
    rows = mutual_reach_groups(number_pages(pages_frame(spark, links))).collect()
    assert {tuple(r) for r in rows} == expected_groups(links) and len(rows) == len(links)


def test_turning_links_around_leaves_groups(spark):
    links = random_links(3, 30, 2)
    turned = {t: [u for u in links if t in links[u]] for t in links}
    assert expected_groups(links) == {tuple(r) for r in mutual_reach_groups(number_pages(pages_frame(spark, turned))).collect()}


def test_steps_of_mutual_reach_broadcast_nothing(spark, monkeypatch):
    plans, keep = [], structure.stored

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    graph = number_pages(pages_frame(spark, {"A": ["B"], "B": ["A", "C"], "C": []}))
    monkeypatch.setattr(structure, "stored", stored)
    mutual_reach_groups(graph)
    joins = [p for p in plans[:-1] if "Join" in p]
    assert joins and not any("Broadcast" in p for p in joins)


def test_triangles_equal_plain_python(spark):
    links = random_links(4, 40, 5)
    near = neighbours_of(links)
    want = {}
    for t, around in near.items():
        closed = sum(v in near[u] for u, v in combinations(around, 2))
        pairs = len(around) * (len(around) - 1) // 2
        want[t] = (len(around), closed, pytest.approx(closed / pairs) if pairs else None)
    got = {r.title: (r.neighbours, r.triangles, r.clustering) for r in neighbour_triangles(number_pages(pages_frame(spark, links))).collect()}
    assert got == want


def test_a_hub_makes_few_wedges(spark):
    links = {"Hub": [f"P{k}" for k in range(3000)]} | {f"P{k}": [f"P{k + 1}"] for k in range(3000)} | {"P3000": []}
    graph = number_pages(pages_frame(spark, links))
    pairs = graph.neighbours()
    assert wedges(degree_ordered(pairs)).count() <= 2 * 6000
    assert both_ways(pairs).groupBy("a").count().agg(F.max("count")).first()[0] == 3000


def test_cores_equal_plain_python(spark):
    square = {t: [u for u in "ABCD" if u > t] for t in "ABCD"} | {"E": ["A"], "F": []}
    for links in (random_links(5, 40, 5), square):
        got = {r.title: r.core for r in core_numbers(number_pages(pages_frame(spark, links))).collect()}
        assert got == expected_cores(links)


def test_no_pages(spark):
    graph = number_pages(spark.createDataFrame([], "title string, links array<string>"))
    for job in (mutual_reach_groups, neighbour_triangles, core_numbers):
        assert job(graph).collect() == []
