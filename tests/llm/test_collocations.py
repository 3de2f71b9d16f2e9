"""Collocations against plain Python, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from linkrank.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least, inside=80, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found, most = [], Counter()
        for p, a in f.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1) if a >= least else ():
                    most[p[i : i + k]] = max(most[p[i : i + k]], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (p in most and 100 * most[p] >= inside * a):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up_rows():
    draw = random.Random(5)
    common = "the The of A b-c x's straße ÄB 日本 \u0085  n 1/2 ( )".split(" ")
    rows = []
    for k in range(300):
        words = draw.choices(common, range(len(common), 0, -1), k=draw.randrange(40))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]) for w in words)
        rows.append((text + " new york city hall" * (k % 3), draw.choice(["en", "en", "de", None, ""])))
    return rows + [(None, "en"), ("", None), ("a b " * 4000, "en"), ("  .,. ", "fr")]


ROWS = made_up_rows()


def report(spark, rows, **options):
    docs = spark.createDataFrame([(k, *row, "mine") for k, row in enumerate(rows)], "n long, text string, lang string, phrase string")
    got = [tuple(r) for r in C.collocations(docs, **options).collect()]
    assert len(set(got)) == len(got)
    return set(got)


@pytest.mark.parametrize("least, top", [(2, 2000), (30, 2000), (5, 7), (100000, 5)])
def test_report_equals_plain_python(spark, least, top):
    assert report(spark, ROWS, least=least, top=top) == by_hand(ROWS, least, top=top)


def test_tables_with_nulls_and_repeated_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert {tuple(r) for r in C.collocations(docs).collect()} == by_hand(rows, 30)


def test_empty_table(spark):
    assert report(spark, []) == set()


def test_stretches_cover_every_phrase_once(monkeypatch):
    monkeypatch.setattr(C, "STRETCH", 5)
    texts = ["a b c d e f g h i j k. l m n", "", "o p q r s t u v w x y z"] * 3
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "de", "en"] * 3), pa.array(texts)], ["lang", "text"])
    got = Counter()
    for lang, words, starts in C.stretches(iter([batch, batch])):
        padded = words + [C.END] * 4
        got.update((lang, *padded[i : i + 4]) for i in range(starts) if C.END not in padded[i : i + 4])
    want = Counter()
    for lang, text in list(zip(["en", "de", "en"] * 3, texts)) * 2:
        for piece in text.split("."):
            words = piece.encode().split()
            want.update((lang, *words[i : i + 4]) for i in range(len(words) - 3))
    assert got == want
