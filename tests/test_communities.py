"""Topic communities on made-up wikis: planted topics, and modularity against one page moving at a time."""

import random
from collections import Counter, defaultdict

import pytest

from linkrank.operators.communities import topic_communities
from linkrank.operators.numbered import number_pages
from test_structure import neighbours_of, pages_frame, random_links


def modularity(near, group):
    m = sum(map(len, near.values())) / 2
    inside, held = Counter(), Counter()
    for t, around in near.items():
        held[group[t]] += len(around)
        inside[group[t]] += sum(group[u] == group[t] for u in around) / 2
    return sum(inside[g] / m - (held[g] / (2 * m)) ** 2 for g in held)


def one_at_a_time(near):
    """Pages move in title order until none wants to; then groups move as pages, until nothing does."""
    weights = {t: Counter(dict.fromkeys(around, 1)) for t, around in near.items()}
    strength, where = {t: len(n) for t, n in near.items()}, {t: t for t in near}
    total = sum(strength.values())
    while True:
        group = {t: t for t in weights}
        held, moving = dict(strength), True
        while moving:
            moving = False
            for t in sorted(weights):
                to = defaultdict(int, {group[t]: 0})
                for u, w in weights[t].items():
                    to[group[u]] += w if u != t else 0
                held[group[t]] -= strength[t]
                value = {g: w - strength[t] * held[g] / total for g, w in to.items()}
                best = min(value, key=lambda g: (-value[g], g))
                if value[best] > value[group[t]] + 1e-12:
                    group[t], moving = best, True
                held[group[t]] += strength[t]
        if len(set(group.values())) == len(weights):
            return where
        where = {t: group[g] for t, g in where.items()}
        merged, sums = defaultdict(Counter), Counter()
        for t, own in weights.items():
            sums[group[t]] += strength[t]
            merged[group[t]] += Counter()
            for u, w in own.items():
                merged[group[t]][group[u]] += w
        weights, strength = merged, sums


def topics(spark, links):
    return {r.title: r.community for r in topic_communities(number_pages(pages_frame(spark, links))).collect()}


def planted(seed):
    draw = random.Random(seed)
    links = {f"T{g}-{k}": [f"T{g}-{draw.randrange(12)}" for _ in range(6)] for g in range(5) for k in range(12)}
    for t in list(links)[::6]:
        links[t].append(draw.choice(list(links)))
    return links | {"Alone": ["Missing"]}


def test_planted_topics_are_found(spark):
    got = topics(spark, planted(1))
    assert got == {t: "Alone" if t == "Alone" else f"{t.split('-')[0]}-0" for t in got}


@pytest.mark.parametrize("links", [random_links(8, 80, 4), planted(2)], ids=["random", "planted"])
def test_modularity_keeps_up_and_reruns_agree(spark, links):
    near, got = neighbours_of(links), topics(spark, links)
    assert modularity(near, got) >= 0.9 * modularity(near, one_at_a_time(near))
    members = defaultdict(list)
    for t, community in got.items():
        members[community].append(t)
    assert all(min(ts) == community for community, ts in members.items())
    turned = dict(reversed([(t, targets * 2) for t, targets in links.items()]))
    assert topics(spark, turned) == got


def test_no_links(spark):
    assert topics(spark, {"A": [], "B": ["B", "Missing"]}) == {"A": "A", "B": "B"}
