"""Pages spread over several lines, with tags and line ends dealt at random for these tests."""

import random

import pytest

from linkrank.operators.pages import join_page_lines


def by_hand(rows):
    out, state = set(), {}
    for dump_file, line_no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        place, rest, open_page = 0, line or "", state.pop(dump_file, None)
        while True:
            starts, ends = rest.find("<page>"), rest.find("</page>")
            if starts >= 0 and (ends < 0 or starts < ends):
                place += 1
                open_page, rest = (line_no, place, "<page>"), rest[starts + 6 :]
            elif ends >= 0:
                if open_page:
                    text = open_page[2] + rest[: ends + 7]
                    out.add((dump_file, *open_page[:2], text.replace("\n", "").replace("\r", "")))
                open_page, rest = None, rest[ends + 7 :]
            else:
                if open_page:
                    state[dump_file] = (*open_page[:2], open_page[2] + rest)
                break
    return out


def random_rows(seed):
    draw = random.Random(seed)
    pieces = ["<page>", "</page>", "text ", "[[B]]", "\n", "\r", "", "</pag", " "]
    weights = [3, 3, 3, 2, 1, 1, 2, 1, 1]
    rows = []
    for file in ("a.xml", "b.xml"):
        for n in range(1, 120):
            parts = draw.choices(pieces, weights, k=draw.choice([0, 0, 1, 2, 5]))
            rows.append((file, n, "".join(parts) if draw.random() > 0.05 else None))
    return rows


@pytest.mark.parametrize("block", [1, 7, 100_000])
def test_pages_equal_plain_python(spark, block):
    rows = random_rows(block)
    lines = spark.createDataFrame(rows, "dump_file string, line_no long, line string").repartition(5)
    got = [tuple(r) for r in join_page_lines(lines, block).collect()]
    assert set(got) == by_hand(rows) and len(got) == len(set(got))


def test_spreading_a_page_changes_nothing(spark):
    text = "<page><title>A</title><text>[[B]] [[C]]</text></page>"
    # The tags stay whole; the text between them goes letter by letter.
    rows = [("one", 1, text)] + [("many", k + 1, piece) for k, piece in enumerate(["<page>", *text[6:-7], "</page>"])]
    lines = spark.createDataFrame(rows, "dump_file string, line_no long, line string")
    assert {r.line for r in join_page_lines(lines, 3).collect()} == {text}
    assert join_page_lines(lines, 3).count() == 2
