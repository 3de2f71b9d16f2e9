"""Pages within clicks, and hubs and authorities, against plain Python on made-up wikis."""

import math

import pytest

from linkrank.operators import reach
from linkrank.operators.numbered import number_pages
from linkrank.operators.reach import hubs_and_authorities, pages_within_clicks
from test_structure import pages_frame, random_links


def within(links, start, clicks):
    seen, last = {start}, {start}
    for _ in range(clicks):
        last = {u for t in last for u in links[t] if u in links} - seen
        seen |= last
    return len(seen) - 1


@pytest.mark.parametrize("clicks", [1, 3])
def test_small_numbers_are_exact(spark, clicks):
    links = random_links(6, 60, 3)
    got = {r.title: r.pages for r in pages_within_clicks(number_pages(pages_frame(spark, links)), clicks).collect()}
    assert got == {t: within(links, t, clicks) for t in links}


def test_large_numbers_are_close(spark):
    links = {f"P{k}": [f"P{(k * 60 + j + 1) % 5000}" for j in range(2 + k % 60)] for k in range(5000)}
    got = {r.title: r.pages for r in pages_within_clicks(number_pages(pages_frame(spark, links))).collect()}
    errors = sorted(abs(got[t] / within(links, t, 3) - 1) for t in list(links)[::25])
    assert errors[-1] <= 0.25 and errors[int(0.99 * len(errors)) - 1] <= 0.1


def scores_by_hand(links, rounds):
    hub = {t: 1.0 for t in links}
    for _ in range(rounds):
        authority = {t: sum(hub[s] * links[s].count(t) for s in links) for t in links}
        length = math.sqrt(sum(v * v for v in authority.values())) or 1.0
        authority = {t: v / length for t, v in authority.items()}
        hub = {s: sum(authority[t] for t in links[s] if t in links) for s in links}
        length = math.sqrt(sum(v * v for v in hub.values())) or 1.0
        hub = {t: v / length for t, v in hub.items()}
    return {t: (pytest.approx(hub[t], abs=1e-9), pytest.approx(authority[t], abs=1e-9)) for t in links}


@pytest.mark.parametrize("links", [random_links(7, 30, 4), {"A": ["Missing", ""], "B": []}], ids=["random", "no links"])
def test_scores_equal_plain_python(spark, links):
    got = {r.title: (r.hub, r.authority) for r in hubs_and_authorities(pages_frame(spark, links)).collect()}
    assert got == scores_by_hand(links, 10)


def test_hub_scores_move_under_numbers(spark, monkeypatch):
    moved, keep = [], reach.stored
    monkeypatch.setattr(reach, "stored", lambda df, name: moved.append(dict(df.dtypes)) or keep(df, name))
    hubs_and_authorities(pages_frame(spark, {"A": ["B"], "B": ["A"]}), rounds=1)
    assert moved and not any("string" in types.values() for types in moved)
