"""A plain-Python statement of the ranking rule, for checking the Spark jobs.

It works on a list of dump lines and follows the rule step by step with no
cleverness: count non-empty lines, extract the last title and every link of
each titled line, send ``1/N`` from every record in round 1, collapse
repeated titles to their greatest link list, and from round 2 send each
page's rank along its collapsed links. Python's ``.`` differs from Java's
only on U+0085, U+2028 and U+2029 (and a carriage return), which the
generated inputs never contain.
"""

import re

TITLE = re.compile(r"<title>(.*?)</title>")
TEXT = re.compile(r"<text(.*?)</text>")
LINK = re.compile(r"\[\[(.*?)\]\]")


def records_of(lines):
    records = []
    for line in lines:
        if not line:
            continue
        titles = TITLE.findall(line)
        if not titles or titles[-1] == "":
            continue
        links = [
            target.replace("[[", "").replace("]]", "")
            for body in TEXT.findall(line)
            for target in LINK.findall(body)
        ]
        records.append((titles[-1], links))
    return records


def degree(links):
    slots = [i + 1 for i, x in enumerate(links) if x != ""]
    return max(slots) if slots else 0


def collapsed(records):
    pages = {}
    for title, links in records:
        if title not in pages or links > pages[title]:
            pages[title] = links
    return pages


def _spread(senders, pages, rank_of, damping):
    base = round(1.0 - damping, 15)
    inbound = dict.fromkeys(pages, 0.0)
    for title, links in senders:
        d = degree(links)
        for target in links:
            if target != "" and target in inbound:
                inbound[target] += rank_of(title) / d
    return {t: base + damping * s for t, s in inbound.items()}


def page_count(lines):
    return sum(1 for line in lines if line)


def ranks_by_round(lines, rounds, damping=0.85):
    """``[r_1, r_2, ...]``: each a dict of page title to rank."""
    n = page_count(lines)
    records = records_of(lines)
    pages = collapsed(records)
    out = []
    if rounds <= 0 or not pages:
        return out
    ranks = _spread(records, pages, lambda _t: 1.0 / n, damping)
    out.append(ranks)
    for _ in range(2, rounds + 1):
        ranks = _spread(list(pages.items()), pages, ranks.__getitem__, damping)
        out.append(ranks)
    return out


def ranks_after(lines, rounds, damping=0.85):
    history = ranks_by_round(lines, rounds, damping)
    if history:
        return history[-1]
    n = page_count(lines)
    return {t: (1.0 / n if n else 0.0) for t in collapsed(records_of(lines))}


def converged(lines, tolerance=1e-6, max_rounds=200, damping=0.85):
    """``(ranks, k)`` for the first round whose largest change is below ``tolerance``."""
    n = page_count(lines)
    records = records_of(lines)
    pages = collapsed(records)
    previous = dict.fromkeys(pages, 1.0 / n if n else 0.0)
    ranks = _spread(records, pages, lambda _t: 1.0 / n, damping)
    k = 1
    while True:
        change = max(abs(ranks[t] - previous[t]) for t in pages)
        if change < tolerance or k >= max_rounds:
            return ranks, k
        previous = ranks
        ranks = _spread(list(pages.items()), pages, ranks.__getitem__, damping)
        k += 1
