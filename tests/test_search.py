"""The word index against a plain-Python version on made-up pages."""

from collections import defaultdict

import regex

import brute
from helpers import lines_frame, page_line
from linkrank.operators.search import page_words, pages_by_word

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")

LINES = [
    page_line("Main Page", "common Straße &amp; [[Other|ALIAS]] x2 ٣"),
    page_line("Main Page", "common again, étude"),
    "<title>Tag</title><text xml:space=\"preserve\">a > b common</text><text/><text bytes='1'>second</text>",
    "<title>No end of tag</title><text hidden</text>",
    "<title></title><text>untitled</text>",
    "",
    None,
    *(page_line(f"P{k:02d}", f"Common {'rare' if k % 9 == 0 else ''} " + "again " * k) for k in range(30)),
]


def expected(lines, ranks, k):
    held = defaultdict(set)
    for line in filter(None, lines):
        for title, _ in brute.records_of([line]):
            texts = [title, *(body.partition(">")[2] for body in brute.TEXT.findall(line))]
            for text in texts:
                for word in WORD.findall(text):
                    held[word.lower()].add(title)
    rows = []
    for word, titles in held.items():
        best = sorted(titles, key=lambda t: (-ranks[t], t))[:k]
        rows += [(word, place + 1, title, ranks[title]) for place, title in enumerate(best)]
    return sorted(rows)


def test_best_pages_of_every_word(spark):
    titles = {t for line in filter(None, LINES) for t, _ in brute.records_of([line])}
    ranks = {title: 0.15 + len(title) + (k % 4) / 8 for k, title in enumerate(sorted(titles))}
    frame = spark.createDataFrame(list(ranks.items()), "title string, rank double")
    got = pages_by_word(page_words(lines_frame(spark, LINES)), frame, 10)
    assert sorted(map(tuple, got.collect())) == expected(LINES, ranks, 10)


def test_each_task_cuts_its_words_before_they_move(spark):
    frame = spark.createDataFrame([("A", 1.0)], "title string, rank double")
    index = pages_by_word(page_words(lines_frame(spark, LINES)), frame)
    plan = index._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "Python" not in plan


def test_no_lines_give_no_words(spark):
    frame = spark.createDataFrame([], "title string, rank double")
    assert pages_by_word(page_words(lines_frame(spark, [])), frame).count() == 0
