"""Alerts for missing pages over made-up lines that arrive in any order, with a restart between batches."""

import os
import random
import re
from datetime import datetime, timedelta, timezone

import pytest

from helpers import page_line
from linkrank.streaming import jobs as J
from linkrank.streaming.overdue import open_alerts, stream_overdue_pages
from test_streaming import land

DAY = timedelta(days=1)


def timed(title, links, *times):
    stamps = "".join(f"<timestamp>{t}</timestamp>" for t in times)
    return stamps + page_line(title, " ".join(f"[[{t}]]" for t in links))


def by_hand(lines):
    since, pages, clock = {}, set(), None
    for line in lines:
        title = re.findall("<title>(.*?)</title>", line or "")
        if not title or not title[-1]:
            continue
        pages.add(title[-1])
        times = []
        for text in re.findall("<timestamp>(.*?)</timestamp>", line):
            try:
                times.append(datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ"))
            except ValueError:
                pass
        if times:
            clock = max(times + [clock or times[0]])
            for target in set(re.findall(r"\[\[(.*?)\]\]", line)) - {""}:
                since[target] = min(max(times), since.get(target, max(times)))
    return {(t, s) for t, s in since.items() if t not in pages and s + 30 * DAY <= clock}


def made_up_lines(seed):
    draw = random.Random(seed)
    lines = [None, "", "<mediawiki>"]
    for k in range(120):
        when = datetime(2026, 1, 1) + timedelta(hours=draw.randrange(24 * 90))
        stamps = draw.choice([[f"{when:%Y-%m-%dT%H:%M:%SZ}"]] * 4 + [[], ["2026-02-30T00:00:00Z"], ["2026-01-05T00:00:00Z", "2026-01-02T00:00:00Z"]])
        lines.append(timed(f"P{draw.randrange(60)}", [f"P{draw.randrange(120)}" for _ in range(3)] + [""], *stamps))
    # Due to the second, and one second short of it.
    lines += [timed("X", ["Due"], "2026-03-02T00:00:01Z"), timed("Y", ["Not due"], "2026-03-02T00:00:02Z"), timed("Z", [], "2026-04-01T00:00:01Z")]
    draw.shuffle(lines)
    return lines


@pytest.mark.parametrize("cuts", [[0, 126], [0, 40, 41, 126]])
def test_alerts_equal_plain_python_after_restarts(spark, out_dir, cuts):
    lines, landing = made_up_lines(len(cuts)), os.path.join(out_dir, "landing")
    os.makedirs(landing)
    for low, high in zip(cuts, cuts[1:]):
        land(landing, f"part-{low}.parquet", lines[low:high], low + 1)
        stream_overdue_pages(J.dump_line_stream(spark, landing), f"{out_dir}/out", f"{out_dir}/checkpoint")
        got = {(r.target, r.wanted_since.astimezone(timezone.utc).replace(tzinfo=None)) for r in open_alerts(spark, f"{out_dir}/out").collect()}
        assert got == by_hand(lines[:high])


def test_a_late_page_cancels_its_alert(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    os.makedirs(landing)
    steps = [
        ([timed("A", ["Late"], "2026-01-01T00:00:00Z")], []),
        ([timed("B", [], "2026-02-01T00:00:00Z")], ["Late"]),
        ([page_line("Late", "")], []),
        ([timed("C", ["Late"], "2025-01-01T00:00:00Z")], []),
    ]
    for k, (lines, want) in enumerate(steps):
        land(landing, f"part-{k}.parquet", lines, k + 1)
        stream_overdue_pages(J.dump_line_stream(spark, landing), f"{out_dir}/out", f"{out_dir}/checkpoint")
        assert [r.target for r in open_alerts(spark, f"{out_dir}/out").collect()] == want


def test_no_lines_no_alerts(spark, out_dir):
    assert open_alerts(spark, out_dir).collect() == []
