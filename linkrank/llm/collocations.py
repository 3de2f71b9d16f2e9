"""Phrases whose words keep company more than their parts do, mined from stripes.

A stripe belongs to a prefix and counts the words that come next, the end of
the piece included. Tasks build stripes for stretches of text, and equal
entries are added up across tasks; a merged stripe lies as one row per next
word, so that of a very common word spreads over many tasks. The one
structure gives everything: an entry is the count of the longer phrase, a
stripe's sum that of its prefix, and its greatest entry tells whether the
prefix mostly occurs inside a longer phrase.

One-word prefixes come first. A phrase can only be frequent where each pair of
its words is, so longer prefixes are counted only there. The frequent pairs
reach the tasks as a bitmap of bounded size; where it errs, a phrase is counted
in vain.

Every row is a document, with or without an id. A null text is empty, a null
language is ``und``, and rows that repeat count again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import BITMAP_BITS, read_table
from linkrank.session import stored

#: Words counted at a time. Three word numbers must fit in 63 bits.
STRETCH = 1 << 18
#: Most words of a phrase.
LONGEST = 4
#: The bitmap of frequent pairs has about this many bits for each, within limits of 128 KB and 128 MB.
BITS_PER_PAIR, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 30

# A-Z lower-cased, a tab as a blank, and one mark for everything that ends a piece.
END = b"!"
TEXT_BYTES = bytes(
    END[0] if b in b".,;:!?\n\v\f\r" else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)
STRIPES = "lang string, prefix string, next array<string>, n array<long>"


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], int]]:
    """``(lang, words, starts)``: texts in a row, with an end mark after every piece.

    Phrases that begin at the first ``starts`` words are to be counted; the
    words after those only complete them.
    """
    held: dict[str, list[bytes]] = defaultdict(list)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = held[lang]
            words += text.as_buffer().to_pybytes().translate(TEXT_BYTES).replace(END, b" ! ").split()
            words.append(END)
            at = 0
            while len(words) - at >= STRETCH + LONGEST:
                yield lang, words[at : at + STRETCH + LONGEST], STRETCH
                at += STRETCH
            del words[:at]
        if sum(map(len, held.values())) > 2 * STRETCH:
            yield from ((lang, words, len(words)) for lang, words in held.items())
            held.clear()
    yield from ((lang, words, len(words)) for lang, words in held.items())


def _numbered(words: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, the end mark first, and each word's place among them, with marks to spare behind."""
    names = [END, *(set(words) - {END})]
    places = dict(zip(names, range(len(names))))
    ids = np.zeros(len(words) + LONGEST, np.int64)
    ids[: len(words)] = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
    return names, ids


def _stripes(lang: str, names: list[bytes], prefix: list[np.ndarray], following: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Rows of stripes from counts sorted by prefix; ``prefix`` holds the numbers of its words, one array a word."""
    starts = np.flatnonzero(np.r_[True, np.any([np.diff(word) != 0 for word in prefix], 0)]) if len(n) else np.empty(0, np.int64)
    text = pa.array(names, pa.binary()).cast(pa.string())
    words = [text.take(pa.array(word[starts])) for word in prefix]
    ends = pa.array(np.append(starts, len(n)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang] * len(starts), pa.string()),
            pc.binary_join_element_wise(*words, " ") if len(words) > 1 else words[0],
            pa.ListArray.from_arrays(ends, text.take(pa.array(following))),
            pa.ListArray.from_arrays(ends, pa.array(n)),
        ],
        ["lang", "prefix", "next", "n"],
    )


def _word_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, starts in stretches(batches):
        names, ids = _numbered(words)
        first = np.flatnonzero(ids[:starts])
        pairs, n = np.unique(ids[first] * len(names) + ids[first + 1], return_counts=True)
        yield _stripes(lang, names, [pairs // len(names)], pairs % len(names), n)


def _merged(documents: DataFrame, build) -> DataFrame:
    """``(lang, prefix, next, n)``: stripes of all texts, added up entry by entry."""
    entries = _texts(documents).mapInArrow(build, STRIPES).select("lang", "prefix", F.explode(F.arrays_zip("next", "n")).alias("entry"))
    return entries.groupBy("lang", "prefix", F.col("entry.next").alias("next")).agg(F.sum("entry.n").alias("n"))


def pair_places(lang: str, first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """Where pairs of hashed words stand in a bitmap of ``bits`` positions, a power of two."""
    mixed = (first + np.uint64(xxhash.xxh3_64_intdigest(lang))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((mixed ^ mixed >> np.uint64(29)) + second) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def _hashes(words: list[bytes] | list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """The ``(lang, prefix, next)`` rows as a bitmap, built in tasks."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_PAIR * pairs.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, first, second = (column.to_pylist() for column in batch.columns)
            first, second, places = _hashes(first), _hashes(second), np.empty(len(langs), np.int64)
            by_lang = np.array(langs, object)
            for lang in set(langs):
                own = by_lang == lang
                places[own] = pair_places(lang, first[own], second[own], bits)
            yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])

    bitmap = np.zeros(bits // 8, np.uint8)
    places = pairs.select("lang", "prefix", "next").mapInArrow(place, "place long")
    parts = places.groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bitmap")
    )
    for part, filled in parts.toLocalIterator():
        at = part * BITMAP_BITS // 8
        bitmap[at : at + len(filled)] = np.frombuffer(bytes(filled), np.uint8)
    return bitmap


def _phrase_stripes(shared):
    """Stripes of two- and three-word prefixes, where all pairs may be frequent."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for lang, words, starts in stretches(batches):
            names, ids = _numbered(words)
            hashes, size = _hashes(names)[ids], len(names)
            places = pair_places(lang, hashes[:-1], hashes[1:], 8 * len(bitmap))
            paired = (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool) & (ids[:-1] > 0) & (ids[1:] > 0)
            triple = paired[:-1] & paired[1:]
            first = np.flatnonzero(triple[:starts])
            codes = (ids[first] * size + ids[first + 1]) * size + ids[first + 2]
            found, own, n = np.unique(codes, return_inverse=True, return_counts=True)
            begin = [found // (size * size), found // size % size]
            yield _stripes(lang, names, begin, found % size, n)
            more = triple[first + 1]
            longer, n = np.unique(own[more] * size + ids[first[more] + 3], return_counts=True)
            prefix = found[longer // size]
            yield _stripes(lang, names, [prefix // (size * size), prefix // size % size, prefix % size], longer % size, n)

    return build


def phrase_counts(documents: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, a)`` of all phrases up to four words that occur ``least`` times, and ``(lang, n)``."""
    spark = documents.sparkSession
    words = stored(_merged(documents, _word_stripes), "word-stripes")
    single = stored(words.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("n").alias("a")), "words")
    pairs = stored(words.where((F.col("n") >= least) & (F.col("next") != END.decode())), "frequent-pairs")
    bitmap = spark.sparkContext.broadcast(pair_bitmap(pairs))
    longer = _merged(documents, _phrase_stripes(bitmap)).where(F.col("n") >= least)
    grown = pairs.unionByName(longer).select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("n").alias("a"))
    phrases = single.where(F.col("a") >= least).unionByName(grown)
    size = F.size(F.split("phrase", " "))
    return stored(phrases.select("lang", "phrase", size.alias("size"), "a"), "phrases"), single.groupBy("lang").agg(F.sum("a").alias("n"))


def _first_words(k: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)


def _after_words(k: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), k - F.col("size"))


def collocations(documents: DataFrame, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much of their parts they make up.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``. ``a`` counts the
    phrase, ``l`` and ``r`` its parts at the cut where the score
    ``floor(2,000,000 a / (l + r))`` is lowest, and ``n`` all words of the
    language. A phrase goes if a longer one that holds it has ``inside``
    percent of its count or more.
    """
    phrases, totals = phrase_counts(documents, least)
    candidates = phrases.where("size > 1")
    # A phrase two words longer is no more frequent than one in between, so one word more decides.
    longer = candidates.where("size > 2")
    ends = F.explode(F.array(_first_words(F.col("size") - 1), _after_words(F.lit(1)))).alias("phrase")
    hidden = longer.select("lang", ends, "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    # Products of counts and scales can pass 64 bits.
    exact = F.lit(1).cast("decimal(20,0)")
    kept = candidates.join(hidden, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (F.col("most") * exact * 100 < F.col("a") * exact * inside)
    )
    cuts = kept.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _first_words(F.col("k")).alias("left"), _after_words(F.col("k")).alias("right"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn(
        "score", F.expr("CAST(2000000 AS DECIMAL(20,0)) * a DIV (l + r)")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language, over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
