"""Token counts of whole texts, huge ones in overlapping chunks.

A huge text is encoded in chunks that overlap, each with the offsets at which
its units begin. Two neighbours are spliced at a unit start that both have
found: from there on the tokenizer sees the same text either way. If the
overlap holds no such place, it is widened until it does or the text ends.

A unit is a blank and the run up to the next blank that a non-blank follows.
Byte-level vocabularies never join text across its start, so a unit's tokens
do not depend on what stands around it, and each is counted once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.bpe import text_slices, tokenizer_file
from linkrank.llm.tables import read_table, texts_of, without_gc

#: Characters of a chunk and, at first, of its overlap with the next.
CHUNK, OVERLAP = 1 << 16, 256
REMEMBERED, SLICE_BYTES = 500_000, 1 << 21

LOOSE_BLANK = re.compile(r" (?!\S)")
UNIT_START = re.compile(r" (?=\S)")


class TokenCounter:
    """Counts tokens as the library does for one byte-level tokenizer file, given as its JSON text."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def units(self, text: str) -> tuple[list[str], list[int]]:
        """The units of a text, all but the first without their leading blank, and each one's token count."""
        units = (UNIT_START.split if LOOSE_BLANK.search(text) else lambda t: t.split(" "))(text)
        later = units[1:]
        new = [u for u in set(later) if u not in self.known]
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = list(set(later))
            found = self.library.encode_batch_fast([" " + u for u in new], add_special_tokens=False)
            self.known.update(zip(new, map(len, found)))
        first = len(self.library.encode(units[0], add_special_tokens=False)) if units[0] else 0
        return units, [first, *map(self.known.__getitem__, later)]

    def chunk_tokens(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the units of ``text[start:end]`` begin, and the tokens before each; then both for the end."""
        units, counts = self.units(text[start:end])
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        lengths[1:] += 1
        return start + np.r_[0, np.cumsum(lengths)], np.r_[0, np.cumsum(counts)]

    def count(self, text: str) -> int:
        if len(text) <= self.chunk + self.overlap:
            return sum(self.units(text)[1])
        total, start, since = 0, 0, 0
        while True:
            overlap, end = self.overlap, start + self.chunk
            while True:
                places, before = self.chunk_tokens(text, start, min(len(text), end + overlap))
                if end + overlap >= len(text):
                    return total + int(before[-1] - before[np.searchsorted(places, since)])
                following, _ = self.chunk_tokens(text, end, end + overlap)
                # Neither a chunk's own start nor its end need be the start of a unit.
                common = np.intersect1d(places[1:-1], following[1:-1])
                if len(common):
                    break
                overlap *= 4
            total += int(before[np.searchsorted(places, common[0])] - before[np.searchsorted(places, since)])
            start, since = end, common[0]


_loaded: dict[int, TokenCounter] = {}


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every document that has an id; a null text is empty.

    No special tokens are added; special strings inside a text count as one
    token, which is the library's default.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _loaded:
            _loaded[key] = TokenCounter(shared.value)
        for rows, texts in text_slices(batches, SLICE_BYTES):
            with without_gc():
                counts = [_loaded[key].count(t.decode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return texts_of(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of all documents, marking those over a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
