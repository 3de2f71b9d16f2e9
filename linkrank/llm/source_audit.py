"""How far each source's choice of words lies from the others of its language.

A first pass over the texts counts in how many documents each term stands, and
the terms that enough documents of a language hold become its vocabulary. The
sorted vocabulary is cut into minimal transducers of bounded size. A second
pass streams the texts through them and counts every kept term by source; from
there on a term is only its lexicographic ordinal, which also breaks ties. Terms
are compared in blocks of neighbouring ordinals, so no task needs the
vocabulary whole.

The transducers are handed to all tasks. A pass takes as many as
``PASS_BYTES`` allows; a vocabulary beyond that takes more passes.

Every row is a document, with or without an id. A null text, language or source
is empty, and an empty text has no terms. Rows that repeat count again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import read_table, tasks_for
from linkrank.llm.transducer import FIELDS, Transducer
from linkrank.session import stored

#: Most terms of one transducer.
PIECE_TERMS = 1 << 18
#: Most bytes of transducers that tasks hold at a time.
PASS_BYTES = 1 << 27
#: Neighbouring ordinals that are compared together.
BLOCK = 1 << 10
#: Distinct words a task counts before it hands them on.
HELD_WORDS = 1 << 19

# A term is a run of ASCII letters and non-ASCII characters, A-Z lower-cased: every other byte becomes a blank.
TERM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def _tallies(batches: Iterator[pa.RecordBatch], key: tuple[str, ...], once: bool) -> Iterator[dict[tuple, Counter]]:
    """Count terms by the values of ``key``, once per document or each time; hand over what has gathered now and then."""
    counts, held = defaultdict(Counter), 0
    for batch in batches:
        groups = zip(*(batch.column(name).to_pylist() for name in key))
        for group, text in zip(groups, batch.column("text")):
            terms, own = terms_of(text.as_buffer().to_pybytes()), counts[group]
            held -= len(own)
            own.update(set(terms) if once else terms)
            held += len(own)
            if held > HELD_WORDS:
                yield counts
                counts, held = defaultdict(Counter), 0
    yield counts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counts in _tallies(batches, ("lang",), once=True):
        for (lang,), own in counts.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(own), pa.string()),
                    pa.array(own.keys(), pa.binary()).cast(pa.string()),
                    pa.array(own.values(), pa.int64()),
                ],
                ["lang", "term", "docs"],
            )


def kept_terms(documents: DataFrame, least: int = 10) -> DataFrame:
    """``(lang, term)`` of the terms that at least ``least`` documents of a language hold."""
    counts = _texts(documents).mapInArrow(_document_counts, "lang string, term string, docs long")
    return counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")


PIECES = "piece long, lang string, first binary, terms long, " + ", ".join(f"{name} binary" for name in FIELDS)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One transducer after another from a task's stretch of the sorted terms."""
    part, made, lang, terms = TaskContext.get().partitionId(), 0, None, []

    def piece() -> pa.RecordBatch:
        row = {"piece": part << 32 | made, "lang": lang, "first": terms[0], "terms": len(terms)}
        types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), *[pa.binary()] * len(FIELDS)]
        row.update(Transducer.of_sorted(terms).to_row())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    for batch in batches:
        for own, term in zip(batch.column("lang").to_pylist(), batch.column("term").cast(pa.binary()).to_pylist()):
            if terms and (own != lang or len(terms) == PIECE_TERMS):
                yield piece()
                made, terms = made + 1, []
            lang = own
            terms.append(term)
    if terms:
        yield piece()


def vocabulary(terms: DataFrame) -> DataFrame:
    """The sorted ``(lang, term)`` rows as a stored table of transducers."""
    spread = stored(terms, "kept-terms").repartitionByRange(tasks_for(terms.sparkSession), "lang", "term")
    return stored(spread.sortWithinPartitions("lang", "term").mapInArrow(_build, PIECES), "vocabulary")


def _counting(pieces):
    """Count the kept terms of texts by source; ``pieces`` holds the transducers with their first ordinals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang = defaultdict(list)
        for row, base in pieces.value:
            by_lang[row["lang"]].append((row["first"], base, Transducer.from_row(row)))
        for counts in _tallies(batches, ("lang", "source"), once=False):
            for (lang, source), own in counts.items():
                words = np.array(sorted(own), object)
                # Each transducer reads the words from its first term up to the next one's.
                cuts = [*np.searchsorted(words, np.array([first for first, _, _ in by_lang[lang]], object)), len(words)]
                for (_, base, transducer), low, high in zip(by_lang[lang], cuts, cuts[1:]):
                    places = transducer.ordinals(words[low:high].tolist())
                    known = places >= 0
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang] * int(known.sum()), pa.string()),
                            pa.array([source] * int(known.sum()), pa.string()),
                            pa.array(places[known] + base),
                            pa.array([own[w] for w in words[low:high][known]], pa.int64()),
                        ],
                        ["lang", "source", "ordinal", "n"],
                    )

    return count


COUNTS = "lang string, source string, ordinal long, n long"


def term_counts(documents: DataFrame, pieces: DataFrame, places: list[tuple]) -> DataFrame:
    """``(lang, source, ordinal, n)``: how often each source uses each kept term, where it does.

    ``places`` lists the transducers as ``(piece, first ordinal, bytes)``.
    """
    spark, passes, room = documents.sparkSession, [], 0
    for piece, base, size in places:
        if not passes or size > room:
            passes.append({})
            room = PASS_BYTES
        passes[-1][piece] = base
        room -= size
    counts = []
    for bases in passes:
        rows = pieces.where(F.col("piece").between(min(bases), max(bases))).collect()
        rows = [(row.asDict(), bases[row["piece"]]) for row in sorted(rows, key=lambda row: row["piece"])]
        counts.append(_texts(documents).mapInArrow(_counting(spark.sparkContext.broadcast(rows)), COUNTS))
    if not counts:
        return spark.createDataFrame([], COUNTS)
    return reduce(DataFrame.unionByName, counts).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(1,000,000,000 * (count + 2) / total)``, three digits at a time to stay within 64 bits."""
    share, rest = np.divmod(counts + 2, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return 1 + share


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares lie apart, squared and measured against their sum."""
    return (p - q) ** 2 // (p + q)


def _unchunked(rows: pd.DataFrame) -> pd.DataFrame:
    """Text columns as plain objects: Spark takes none in several chunks, which joined frames have."""
    return rows.astype({name: object for name in ("lang", "source", "other", "item") if name in rows})


def _comparing(top: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Compare the sources of a language over one block of terms."""
        heads, rows = block[block["ordinal"] < 0], block[block["ordinal"] >= 0]
        sources, totals = heads["source"].to_numpy(), heads["total"].to_numpy()
        terms, low = int(heads["terms"].iloc[0]), int(heads["block"].iloc[0]) * BLOCK
        counts = np.zeros((len(sources), min(BLOCK, terms - low)), np.int64)
        counts[pd.Index(sources).get_indexer(rows["source"]), rows["ordinal"].to_numpy() - low] = rows["n"]
        own = shares(counts, totals[:, None])
        everywhere = shares(counts.sum(0), (totals - 2 * terms).sum() + 2 * terms)
        out = []
        for k, source in enumerate(sources):
            apart = gaps(own[k], own).sum(1)
            others = np.arange(len(sources)) != k
            out.append(pd.DataFrame({"source": source, "other": sources[others], "ordinal": -1, "value": apart[others]}))
            marked = np.flatnonzero((counts[k] > 0) & (own[k] > everywhere))
            value = gaps(own[k], everywhere)[marked]
            best = np.lexsort((marked, -value))[:top]
            out.append(pd.DataFrame({"source": source, "other": None, "ordinal": marked[best] + low, "value": value[best]}))
        found = pd.concat(out).assign(lang=heads["lang"].iloc[0])
        return _unchunked(found[["lang", "source", "other", "ordinal", "value"]])

    return compare


def _spell(rows: pd.DataFrame, piece: pd.DataFrame) -> pd.DataFrame:
    if len(rows):
        transducer = Transducer.from_row(piece.iloc[0])
        rows = rows.assign(item=[transducer.term(int(k)).decode() for k in rows["ordinal"] - rows["base"]])
    return _unchunked(rows.reindex(columns=["lang", "source", "item", "ordinal", "value"]))


def source_divergence(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` measures a source against each other one over the whole
    vocabulary. Part ``term`` lists the ``top`` terms that the source uses more
    than its language does. Larger values come first, then smaller items.
    """
    spark = documents.sparkSession
    pieces = vocabulary(kept_terms(documents, least))
    # One row for each transducer.
    size = sum((F.octet_length(name) for name in FIELDS), F.lit(0))
    plan = pieces.select("piece", "lang", "terms", size.alias("size")).orderBy("piece").collect()
    bases, terms = [], Counter()
    for row in plan:
        bases.append((row["piece"], row["lang"], terms[row["lang"]], row["terms"]))
        terms[row["lang"]] += row["terms"]
    places = [(piece, base, row["size"]) for (piece, _, base, _), row in zip(bases, plan)]
    counts = stored(term_counts(documents, pieces, places), "term-counts")

    sizes = spark.createDataFrame(list(terms.items()), "lang string, terms long")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = stored(
        _texts(documents).select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(F.broadcast(sizes), "lang", "left")
        .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("n", F.lit(0)).alias("n")),
        "source-totals",
    )
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("terms") - 1) / BLOCK))).alias("block")
    heads = groups.where("terms > 0").select(
        "lang", blocks, "source", F.lit(-1).cast("long").alias("ordinal"), F.lit(0).cast("long").alias("n"),
        (F.col("n") + 2 * F.col("terms")).alias("total"), "terms",
    )
    body = counts.select(
        "lang", F.floor(F.col("ordinal") / BLOCK).alias("block"), "source", "ordinal", "n",
        F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("terms"),
    )
    compared = stored(
        heads.unionByName(body).groupBy("lang", "block").applyInPandas(
            _comparing(top), "lang string, source string, other string, ordinal long, value long"
        ),
        "compared-sources",
    )

    apart = compared.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("other"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source != other")
        .join(apart, ["lang", "source", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    )
    by_source = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item")))

    place = F.row_number().over(by_source.orderBy(F.desc("value"), "ordinal"))
    best = compared.where("other IS NULL").withColumn("rank", place).where(F.col("rank") <= top)
    bases = spark.createDataFrame(bases, "piece long, lang string, base long, terms long")
    at = F.expr("ordinal >= base AND ordinal < base + terms")
    best = best.join(F.broadcast(bases), "lang").where(at).select("piece", "lang", "source", "ordinal", "base", "value")
    spelled = (
        best.groupBy("piece")
        .cogroup(pieces.select("piece", *FIELDS).groupBy("piece"))
        .applyInPandas(_spell, "lang string, source string, item string, ordinal long, value long")
    )
    marks = spelled.select("lang", "source", F.lit("term").alias("part"), "item", "value", place.alias("rank"))
    return pairs.unionByName(marks)


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of each language apart, over all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
