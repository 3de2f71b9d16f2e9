"""Line deduplication in batches against a plain-Python version, on rows made up for these tests."""

import random
from collections import defaultdict

import pytest

from linkrank.llm.line_dedup import LineRuns, dedup_lines

BLANKS = " \t\n\v\f\r"


def brute(rows, shortest, least):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= shortest and len(ids) >= least}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if gone.get(key(line), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    lines = [f"Shared line number {k:02d} Ä" for k in range(40)] + ["short", "", " \t", "ÄÖÜ" * 7, "äöü" * 7]
    made = []
    for doc_id in range(120):
        own = [rng.choice(lines) for _ in range(rng.randrange(6))] + [f"only document {doc_id} says this"]
        made.append((doc_id, "\n".join(rng.choice((str.upper, str.lower, " {}\r".format))(x) if x.isascii() else x for x in own)))
    # A null text, an empty one, a very long one, repeated rows and an id with two texts.
    return made + [(200, None), (201, ""), (202, "\n".join(lines * 500)), made[5], made[5], (7, lines[1])]


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_any_number_of_batches_gives_the_same_lines(spark, rows, batches):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = dedup_lines(frame, batches=batches, fanout=2).collect()
    assert sorted(map(tuple, got)) == brute(rows, 20, 3)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_full_levels_become_one_run_and_runs_share_no_line(spark):
    runs = LineRuns(spark, fanout=2)
    try:
        for batch in range(5):
            held = [(bytes([k]), 10 * batch + k) for k in range(batch, batch + 4)]
            runs.add(spark.createDataFrame(held, "key binary, doc_id long"))
        assert [len(level) for level in runs.levels] == [1, 0, 1]
        held = [r.key for level in runs.levels for run in level for r in spark.table(run).collect()]
        assert sorted(map(bytes, held)) == [bytes([k]) for k in range(8)]
        assert {bytes(r.key)[0]: r.keeper for r in runs.repeated(3).collect()} == {2: 22, 3: 33, 4: 44, 5: 45}
    finally:
        runs.drop()
