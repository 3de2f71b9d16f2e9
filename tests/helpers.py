"""Builders of small dump tables for tests."""

from linkrank.schemas import DUMP_LINES


def page_line(title, body):
    return f"<title>{title}</title><text>{body}</text>"


def lines_frame(spark, lines, dump_file="test.xml"):
    rows = [(dump_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, DUMP_LINES)


GRAPHS = {
    "basic": [page_line("A", "[[B]] [[C]]"), page_line("B", "[[C]]"), page_line("C", "[[A]]"), page_line("D", "[[C]]")],
    "cycle": [page_line("A", "[[B]]"), page_line("B", "[[C]]"), page_line("C", "[[A]]")],
    "leaky": [
        page_line("A", "[[B]] [[B]] [[A]] [[Nowhere]]"),
        page_line("B", "[[C]] [[A|alias]]"),
        page_line("C", ""),
        page_line("D", ""),
        "",
        "   ",
        "<siteinfo/>",
    ],
    "empties": [page_line("A", "[[]] [[B]] [[]]"), page_line("B", "[[A]] [[]]"), page_line("C", "[[]]")],
    "dups": [page_line("A", "[[B]]"), page_line("A", "[[C]]"), page_line("A", ""), page_line("B", "[[A]]"), page_line("C", "[[A]]")],
    "none": ["", ""],
}

# Ranks after 1, 2 and 10 rounds, worked out by hand from the rule.
EXPECTED = {
    "basic": (4, {1: [0.3625, 0.25625, 0.68125, 0.15], 2: [0.7290625, 0.3040625, 0.649375, 0.15],
                  10: [1.255662605066, 0.664392139072, 1.339322042839, 0.15]}),
    "cycle": (3, {1: [0.433333333333] * 3, 2: [0.518333333333] * 3, 10: [0.868750397106] * 3}),
    "leaky": (6, {1: [0.185416666667, 0.220833333333, 0.220833333333, 0.15],
                  2: [0.189401041667, 0.228802083333, 0.243854166667, 0.15],
                  10: [0.190476186006, 0.230952372012, 0.248154744023, 0.15]}),
    "empties": (3, {1: [0.433333333333, 0.291666666667, 0.15], 2: [0.397916666667, 0.334166666667, 0.15],
                    10: [0.433820215006, 0.334629938258, 0.15]}),
    "dups": (5, {1: [0.49, 0.32, 0.32], 2: [0.694, 0.15, 0.5665], 10: [1.250879009455, 0.15, 1.165997300995]}),
}
