"""Exact duplicates by exchanging compressed fingerprints.

Every input task sorts its documents' fingerprints and sends each owner (a
range of fingerprints) one Golomb-coded message. Owners see which
fingerprints several messages hold and answer with a bitmap per message.
Only the documents marked there, or repeated within their own task, are
suspects; their texts alone are shuffled and compared byte for byte.

Documents without an id are left out. Rows that repeat an id are documents of
their own, told apart by their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import key_filter, maybe_in, read_table, rice_bits, tasks_for, texts_of
from linkrank.session import stored

#: Bits of a fingerprint. More bits cost bandwidth, fewer send more suspects to verification.
FINGERPRINT_BITS = 48

MESSAGES = (
    "part int, owner int, doc_ids array<long>, digests binary, repeats array<int>,"
    " n_codes int, codes binary"
)
MESSAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "owner": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "digests": pa.binary(),
        "repeats": pa.list_(pa.int32()),
        "n_codes": pa.int32(),
        "codes": pa.binary(),
    }
)


def encode_sorted(values: np.ndarray, span: int) -> bytes:
    """Golomb-Rice code of sorted distinct values below ``span``: quotients in unary, then remainders."""
    if not len(values):
        return b""
    k = rice_bits(len(values), span)
    gaps = np.diff(values, prepend=np.int64(0))
    ends = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(k)) & 1
    return np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def decode_sorted(codes: bytes, count: int, span: int) -> np.ndarray:
    """The values that :func:`encode_sorted` was given."""
    if not count:
        return np.empty(0, np.int64)
    k = rice_bits(count, span)
    tail = (count * k + 7) // 8
    raw = np.frombuffer(codes, np.uint8)
    ends = np.flatnonzero(np.unpackbits(raw[: len(raw) - tail]))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(raw[len(raw) - tail :])[: count * k].reshape(count, k)
    rest = bits.astype(np.int64) @ (np.int64(1) << np.arange(k, dtype=np.int64))
    return np.cumsum((quotients.astype(np.int64) << k) + rest)


def _messages(owners: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy(zero_copy_only=False))
            digests.extend(
                hashlib.sha256(text.as_buffer().to_pybytes().lower()).digest()
                for text in batch.column(1)
            )
        if not digests:
            return
        digest = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
        prints = digest[:, :8].copy().view(">u8").ravel() >> np.uint64(64 - FINGERPRINT_BITS)
        order = np.argsort(prints, kind="stable")
        prints, digest, doc_ids = prints[order].astype(np.int64), digest[order], np.concatenate(ids)[order]
        span = -(-(1 << FINGERPRINT_BITS) // owners)
        cuts = np.searchsorted(prints, np.arange(owners + 1, dtype=np.int64) * span)
        part, rows = TaskContext.get().partitionId(), []
        for owner in np.flatnonzero(np.diff(cuts)):
            at = slice(cuts[owner], cuts[owner + 1])
            codes, repeats = np.unique(prints[at] - owner * span, return_counts=True)
            rows.append(
                {
                    "part": part,
                    "owner": int(owner),
                    "doc_ids": doc_ids[at],
                    "digests": digest[at].tobytes(),
                    "repeats": repeats.astype(np.int32),
                    "n_codes": len(codes),
                    "codes": encode_sorted(codes, span),
                }
            )
        for start in range(0, len(rows), 64):
            yield pa.RecordBatch.from_pylist(rows[start : start + 64], MESSAGE_SCHEMA)

    return write


def _answers(owners: int):
    span = -(-(1 << FINGERPRINT_BITS) // owners)

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        values = [decode_sorted(c, n, span) for c, n in zip(messages["codes"], messages["n_codes"])]
        _, slot, seen = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
        shared = np.split(seen[slot] > 1, np.cumsum([len(v) for v in values])[:-1])
        return pd.DataFrame(
            {"part": messages["part"], "owner": messages["owner"], "shared": [np.packbits(s).tobytes() for s in shared]}
        )

    return answer


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            repeats = np.array(row["repeats"])
            shared = np.unpackbits(np.frombuffer(row["shared"], np.uint8))[: len(repeats)]
            suspect = np.repeat((shared > 0) | (repeats > 1), repeats)
            digests = pa.Array.from_buffers(
                pa.binary(32), len(suspect), [None, pa.py_buffer(row["digests"])]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), digests, pa.array(suspect)], ["doc_id", "digest", "suspect"]
            )


def exact_groups(documents: DataFrame, key_bytes: int = 32) -> DataFrame:
    """Each document's group of equal texts: ``(doc_id, keep_id, group_size, digest)``.

    Texts are equal when identical after lower-casing A-Z only; a null text is
    empty. ``keep_id`` is the group's largest ``doc_id`` and ``digest`` the
    SHA-256 of the lower-cased text. ``key_bytes`` of the digest group the
    suspects; groups in which the bytes then differ are split by whole text.
    """
    spark = documents.sparkSession
    texts = texts_of(documents)
    owners = tasks_for(spark)
    messages = stored(texts.mapInArrow(_messages(owners), MESSAGES), "fingerprints")
    answers = (
        messages.select("part", "owner", "n_codes", "codes")
        .groupBy("owner")
        .applyInPandas(_answers(owners), "part int, owner int, shared binary")
    )
    marked = stored(
        messages.select("part", "owner", "doc_ids", "digests", "repeats")
        .join(answers, ["part", "owner"])
        .mapInArrow(_marked, "doc_id long, digest binary, suspect boolean"),
        "marked",
    )
    suspects = marked.where("suspect").select("doc_id", "digest", F.substring("digest", 1, key_bytes).alias("key"))
    bodies = (
        maybe_in(texts, "doc_id", key_filter(suspects, "doc_id"))
        .select("doc_id", _digest().alias("digest"), F.translate("text", _UPPER, _LOWER).alias("body"))
        .join(suspects.dropDuplicates(["doc_id", "digest"]), ["doc_id", "digest"])
        .select("doc_id", "digest", "key", "body")
    )
    groups = stored(
        bodies.groupBy("key").agg(
            F.max("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            (F.min("body") == F.max("body")).alias("verified"),
        ),
        "groups",
    )
    verified = suspects.join(groups.where("verified"), "key").select(*_RESULT)
    clashing = bodies.join(groups.where("NOT verified").select("key"), "key", "left_semi")
    split = clashing.groupBy("body").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = marked.where("NOT suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return alone.unionByName(verified).unionByName(clashing.join(split, "body").select(*_RESULT))


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RESULT = ("doc_id", "keep_id", "group_size", "digest")


def _digest(text: str = "text") -> Column:
    """The SHA-256 of a row's text with A-Z lower-cased; a null text is empty."""
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.translate(text, _UPPER, _LOWER).cast("binary"), 256))


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents without exact copies: of equal texts the largest ``doc_id`` stays, in one row."""
    copies = exact_groups(documents).where("group_size > 1").select("doc_id", "keep_id", "digest")
    copies = stored(copies.distinct(), "copies")
    # A document's own columns travel in one, so that no name clashes.
    rows = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.struct("*").alias("row"))
    # Only rows whose id has copies are told apart by text.
    copied = (
        maybe_in(rows, "doc_id", key_filter(copies, "doc_id"))
        .join(copies.select("doc_id"), "doc_id", "left_semi")
        .withColumn("digest", _digest("row.text"))
        .join(copies.where("doc_id != keep_id"), ["doc_id", "digest"], "left_anti")
    )
    # A text without copies stays as well when its id is that of another text with some.
    kept = copied.dropDuplicates(["doc_id", "digest"]).select("row.*")
    return rows.join(copies, "doc_id", "left_anti").select("row.*").unionByName(kept)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, dropped ones included."""
    return exact_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
