"""Source divergence against plain Python with exact fractions, on rows made up for these tests."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import numpy as np
import pytest

from linkrank.llm import source_audit
from linkrank.llm.source_audit import gaps, shares, source_divergence
from linkrank.llm.transducer import Transducer

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, top):
    """The whole report from (text, lang, source) rows."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = TERM.findall(text.translate(LOWER))
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in {g for g, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = sorted(s for g, s in groups if g == lang)
        table = {s: counts[lang, s] for s in sources}
        table[None] = sum(table.values(), Counter())
        share = {}
        for source, own in table.items():
            total = sum(own[t] for t in kept) + 2 * len(kept)
            share[source] = {t: 1 + floor(Fraction(10**9 * (own[t] + 2), total)) for t in kept}
        gap = lambda a, b, t: (share[a][t] - share[b][t]) ** 2 // (share[a][t] + share[b][t])
        for source in sources:
            pairs = [(o, sum(gap(source, o, t) for t in kept)) for o in sources if o != source]
            marks = [(t, gap(source, None, t)) for t in kept if table[source][t] and share[source][t] > share[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                out |= {(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)}
    return out


def report(spark, rows, **options):
    docs = spark.createDataFrame([(k, *row, "mine") for k, row in enumerate(rows)], "n long, text string, lang string, source string, ordinal string")
    got = [tuple(r) for r in source_divergence(docs, **options).collect()]
    assert len(set(got)) == len(got)
    return set(got)


# Made up: nulls, blanks, one language without kept terms, ties, non-ASCII terms, repeated rows and digits between letters.
ROWS = [
    ("The cat, the dog", "en", "a"),
    ("the CAT sat3on a mat", "en", "b"),
    ("the cat sat3on a mat", "en", "b"),
    ("Straße straße STRAßE éa", "de", "a"),
    ("straße ÉA éa", "de", None),
    ("日本 語 \u0085x", "", "a"),
    ("日本 語 \u0085x", None, "c"),
    (None, "en", "c"),
    ("", None, None),
    ("only once", "fr", "a"),
    ("never again", "fr", "b"),
    ("zz " * 3000 + "the", "en", "a"),
] * 2


@pytest.mark.parametrize("least, top", [(1, 3), (2, 10), (4, 10), (1000, 10)])
def test_report_equals_plain_python(spark, least, top):
    assert report(spark, ROWS, least=least, top=top) == by_hand(ROWS, least, top)


def test_small_pieces_blocks_and_passes_change_nothing(spark, monkeypatch):
    # Functions sent to tasks keep the module's own settings, so only what the driver decides is narrowed here.
    monkeypatch.setattr(source_audit, "PASS_BYTES", 1)
    assert report(spark, ROWS, least=1) == by_hand(ROWS, 1, 10)


def test_empty_table(spark):
    assert report(spark, []) == set()


def test_tables_with_nulls_and_repeated_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert {tuple(r) for r in source_divergence(docs).collect()} == by_hand(rows, 10, 10)


def test_shares_and_gaps_stay_exact():
    for count, total in ((0, 7), (10**13, 10**13 + 9), (123456789012, 987654321098765)):
        want = 1 + 10**9 * (count + 2) // total
        assert shares(np.array([count]), np.array([total]))[0] == want
    assert gaps(1_000_000_001, 1) == 10**18 // 1_000_000_002


def test_transducer_gives_places_and_terms_back():
    terms = sorted({f"{a}{b}{c}".encode() for a in ("", "x", "é") for b in ("", "ab", "b") for c in ("", "ing", "ings")} - {b""})
    built = Transducer.from_row(Transducer.of_sorted(terms).to_row())
    assert built.ordinals(terms).tolist() == list(range(len(terms)))
    assert [built.term(k) for k in range(len(terms))] == terms
    assert built.ordinals([b"", b"xa", b"xabingsx", b"zz"]).tolist() == [-1] * 4
    # Terms that end alike share states: fewer arcs than letters.
    assert len(built.arcs) < sum(map(len, terms))
