"""Documents keep columns named like an operator's own; rows are made up for these tests."""

from linkrank.llm.exact_dedup import without_copies
from linkrank.llm.mixing import mixed_documents
from linkrank.llm.near_dedup import without_near_copies

NAMES = ["_words", "_size", "_taken", "_digest", "_bucket", "row", "size", "taken", "digest", "words", "keep_id", "n_shingles"]
TEXTS = {k: f"text number {k} of a few with words of its own {k * k}" for k in range(1, 9)} | {9: "TEXT number 1 of a few with words of its own 1"}


def docs(spark, repeat=1):
    rows = [(k, text, "ab"[k % 2], *(f"{name}-{k}" for name in NAMES)) for k, text in TEXTS.items()] * repeat
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES))


def check(result, documents):
    assert result.columns == documents.columns
    rows = result.collect()
    assert rows and all(row[name] == f"{name}-{row.doc_id}" for row in rows for name in NAMES)
    return sorted(row.doc_id for row in rows)


def test_exact_dedup_keeps_them(spark):
    assert check(without_copies(docs(spark)), docs(spark)) == [2, 3, 4, 5, 6, 7, 8, 9]


def test_near_dedup_keeps_them(spark):
    assert check(without_near_copies(docs(spark)), docs(spark)) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_mixing_keeps_them(spark):
    for repeat in (1, 2):
        assert set(check(mixed_documents(docs(spark, repeat)), docs(spark))) <= set(TEXTS)
