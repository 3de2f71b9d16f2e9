"""Lines that repeat across documents, found through levelled sorted runs.

Documents come in batches. A batch's line hashes are anti-joined with the
runs so far: what no run holds becomes a run of its own, what one does hold is
kept aside as a count. So no two runs share a hash, and a full level is put
together as one run of the next without counting again. Runs are bucketed and
sorted by hash, so only the new batch moves for these joins.

Lines end at a line feed. Rows without a document id are left out, a null
text is one empty line, and rows that repeat an id count as one document
each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import key_filter, maybe_in, read_table, tasks_for, texts_of
from linkrank.session import stored

BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """A line's hash, blanks at its ends and the case of A-Z aside; None if it is too short to judge."""
    line = line.strip(BLANKS)
    if len(line) < shortest or not line.isascii() and len(line.decode()) < shortest:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_keys(texts: DataFrame, shortest: int) -> DataFrame:
    """``(key, doc_id)`` of every line long enough, once per document."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for text in batch.column("text"):
                own = {line_key(line, shortest) for line in text.as_buffer().to_pybytes().split(b"\n")} - {None}
                found.extend(own)
                counts.append(len(own))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).repeat(counts)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(ids)], ["key", "doc_id"])

    return texts.mapInArrow(keys, "key binary, doc_id long")


class LineRuns:
    """Sorted runs of line hashes on levels; ``fanout`` runs of a level become one of the next.

    Runs are catalog tables ``(key, docs, keeper)``: how many documents of one
    batch hold the line, and the largest id among them. :meth:`drop` removes them.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self.again: list[DataFrame] = []
        self._made: list[str] = []

    def add(self, keys: DataFrame) -> None:
        """Take in a batch of ``(key, doc_id)`` rows, once per document and line, in any order of batches."""
        counted = keys.groupBy("key").agg(
            F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper")
        )
        batch = fresh = self._save(counted)
        if runs := [run for level in self.levels for run in level]:
            unseen = self.spark.table(batch)
            for run in runs:
                unseen = unseen.join(self.spark.table(run), "key", "left_anti")
            fresh = self._save(unseen)
            seen = self.spark.table(batch).join(self.spark.table(fresh), "key", "left_anti")
            self.again.append(stored(seen, "lines-again"))
            self._drop(batch)
        self._put(0, fresh)

    def _put(self, level: int, run: str) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            merged = self._save(self._union(map(self.spark.table, full)))
            for old in full:
                self._drop(old)
            self._put(level + 1, merged)

    def _save(self, rows: DataFrame) -> str:
        name, buckets = f"line_run_{uuid.uuid4().hex}", tasks_for(self.spark)
        self._made.append(name)
        rows.repartition(buckets, "key").write.bucketBy(buckets, "key").sortBy("key").saveAsTable(name)
        return name

    def _drop(self, name: str) -> None:
        self._made.remove(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def drop(self) -> None:
        """Remove all runs; nothing read from them can be computed afterwards."""
        for name in list(self._made):
            self._drop(name)

    @staticmethod
    def _union(tables: Iterable[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, tables)

    def repeated(self, least: int) -> DataFrame:
        """``(key, keeper)`` of the lines that at least ``least`` documents hold."""
        # Spark 4.1 groups a union of bucketed tables alone without a shuffle, and so splits keys. The counts kept
        # aside, which exist whenever there are several runs, are not bucketed and prevent that.
        rows = self._union([*(self.spark.table(run) for level in self.levels for run in level), *self.again])
        total = rows.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
        return total.where(F.col("docs") >= least).select("key", "keeper")


def without_keys(shortest: int):
    """Drop a document's listed lines; the others keep their order."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch.column("text"), batch.column("keys")):
                lines = kept = text.as_buffer().to_pybytes().split(b"\n")
                if keys.is_valid:
                    gone = set(keys.as_py())
                    kept = [line for line in lines if line_key(line, shortest) not in gone]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(before, pa.int64()),
                    pa.array(dropped, pa.int64()),
                ],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    return rewrite


def dedup_lines(
    documents: DataFrame, shortest: int = 20, least: int = 3, batches: int = 5, fanout: int = 4
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: documents without the lines that others repeat.

    A line of at least ``shortest`` characters that at least ``least``
    documents hold stays only in the one with the largest id. ``batches``
    ranges of ids are taken in one after the other; how many there are does
    not change the result.
    """
    texts = texts_of(documents)
    keys = stored(line_keys(texts, shortest), "line-keys")
    cuts = texts.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.05) if batches > 1 else []
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    runs = LineRuns(documents.sparkSession, fanout)
    try:
        for low, high in zip(bounds, bounds[1:]):
            batch = keys if low is None else keys.where(F.col("doc_id") > low)
            runs.add(batch if high is None else batch.where(F.col("doc_id") <= high))
        repeated = stored(runs.repeated(least), "repeated-lines")
    finally:
        runs.drop()
    # Only lines that may be listed are worth moving to the join.
    candidates = maybe_in(keys, "key", key_filter(repeated, "key"))
    drops = (
        candidates.join(repeated, "key")
        .where("doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias("keys"))
    )
    return texts.join(stored(drops, "dropped-lines"), "doc_id", "left").mapInArrow(
        without_keys(shortest), "doc_id long, text string, n_lines long, n_dropped long"
    )


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents after line deduplication: lines before, lines dropped, digest of what stays."""
    return dedup_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
