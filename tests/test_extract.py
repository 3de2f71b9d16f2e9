import pytest
from pyspark.sql import functions as F

from helpers import lines_frame, page_line
from linkrank.functions.markup import links_of_bodies, out_degree_of
from linkrank.operators.extract import (
    build_link_graph,
    count_pages,
    drop_empty_lines,
    extract_links,
    extract_text_bodies,
    extract_titles,
    validate_dump_lines,
)

# Made-up dump lines, several deliberately malformed.
# (line, expected title or None when the line gives no record, expected links)
LINES = [
    ('<title>A</title><text xml:space="preserve">[[B]] [[C]]</text>', "A", ["B", "C"]),
    ("<title>X</title><title>Y</title>", "Y", []),
    ("<title>X</title><title></title>", None, None),
    ("<text>[[B]]</text>", None, None),
    ("<title>A</title>[[Out]]<text>[[B]]</text><text>[[C]]</text>", "A", ["B", "C"]),
    ("<title>A</title><text>[[B]]", "A", []),
    ("<title>A</title><text>[[B]]\u2028</text>", "A", []),
    ("<title>A</title><text>[[B]]\u0085</text>", "A", []),
    ("<title>A\tB</title><text>[[C]]</text>", "A\tB", ["C"]),
    ("<TITLE>A</TITLE><text>[[B]]</text>", None, None),
    ("<title> padded </title><text>[[B]]</text>", " padded ", ["B"]),
]

# (text body, expected links, expected out-degree)
BODIES = [
    ("[[B|alias]]", ["B|alias"], 1),
    ("[[A#History]] [[ A ]] [[a]] [[A&amp;B]]", ["A#History", " A ", "a", "A&amp;B"], 4),
    ("[[File:x.png|see [[B]] here]]", ["File:x.png|see B"], 1),
    ("[[[A]]]", ["[A"], 1),
    ("[[a][[]b]]", ["ab"], 1),
    ("[[A", [], 0),
    ("[[B]] [[B]]", ["B", "B"], 2),
    ("[[]] [[B]] [[]]", ["", "B", ""], 2),
    ("[[]]", [""], 0),
    ("[[C#]] [[B]]", ["C#", "B"], 2),
    ("[[x#####y]]", ["x#####y"], 1),
    ("[[a,,,,,b]]", ["a,,,,,b"], 1),
]


def test_whole_lines(spark):
    lines = lines_frame(spark, [line for line, _, _ in LINES])
    got = {
        r["line_no"]: (r["title"], r["links"])
        for r in build_link_graph(lines, keep=("line_no",)).collect()
    }
    for i, (_, title, links) in enumerate(LINES, start=1):
        if title is None:
            assert i not in got
        else:
            assert got[i] == (title, links)


def test_link_bodies_and_degrees(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in BODIES], "body STRING")
    links = df.select(links_of_bodies(F.array("body")).alias("links"))
    rows = links.select("links", out_degree_of("links").alias("d")).collect()
    for row, (_, want_links, want_degree) in zip(rows, BODIES):
        assert row["links"] == want_links
        assert row["d"] == want_degree


def test_last_title_and_all_bodies(spark):
    line = '<title>X</title><text a="1">[[P]]</text><title>Y</title><text>[[Q]]</text>'
    lines = lines_frame(spark, [line, None])
    titled = extract_titles(lines).orderBy("line_no").collect()
    assert [r["title"] for r in titled] == ["Y", None]
    bodies = extract_text_bodies(lines).orderBy("line_no").collect()
    assert bodies[0]["bodies"] == [' a="1">[[P]]', ">[[Q]]"]
    assert bodies[1]["bodies"] == []
    links = extract_links(lines).orderBy("line_no").collect()
    assert links[0]["links"] == ["P", "Q"]


def test_counted_lines_keep_blanks_and_drop_null_and_empty(spark):
    # Made-up dump lines: a header, a blank line, an empty one, a null and a page.
    raw = ["<mediawiki>", "   ", "", None, "\t", page_line("A", "[[B]]")]
    lines = lines_frame(spark, raw)
    assert count_pages(lines).first()["n"] == 4
    kept = [r["line"] for r in drop_empty_lines(lines).orderBy("line_no").collect()]
    assert kept == ["<mediawiki>", "   ", "\t", page_line("A", "[[B]]")]


@pytest.mark.parametrize(
    "line, reason",
    [
        (None, "null"),
        ("", "empty"),
        (" \t ", "blank"),
        ("</page>", "no_title"),
        ("<title></title><text>x</text>", "empty_title"),
        ("<title>A</title><text>x</text><title>B</title><text>y</text>", "several_titles"),
        ("<title>A</title><text>never closed", "no_text"),
        ("<title>A</title><text bytes='3' />", "no_text"),
        (page_line("A", "[[B]]"), None),
    ],
)
def test_validation_reasons(spark, line, reason):
    flagged = validate_dump_lines(lines_frame(spark, [line])).collect()
    if reason is None:
        assert flagged == []
    else:
        assert [r["reason"] for r in flagged] == [reason]
