"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector, less a common centre, is rotated and kept as its signs, packed,
with two correction scalars. From these the inner product with a query is
estimated together with an error bound. Candidates whose upper bound reaches
the exact scores of the query's k best estimates are ranked by the original
vectors in double precision.

Queries and candidates meet block by block, so no task holds either side
whole. Equal vectors are one candidate that stands for its smallest ids.
Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import read_table
from linkrank.session import stored

#: Bits per component of a query while it meets the codes.
QUERY_BITS = 5


@dataclass
class OneBitCodes:
    """Signs of rotated vectors in 64-bit words, and the scalars that undo what the signs lose."""

    words: np.ndarray
    norm: np.ndarray
    match: np.ndarray


@dataclass
class Rotation:
    centre: np.ndarray
    turn: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, seed: int = 7) -> Rotation:
        turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))
        return cls(sample.mean(0), turn)

    def encode(self, vectors: np.ndarray) -> OneBitCodes:
        rest = (vectors - self.centre) @ self.turn
        norm = np.linalg.norm(rest, axis=1)
        signs = np.zeros((len(rest), -(-rest.shape[1] // 64) * 64), np.uint8)
        signs[:, : rest.shape[1]] = rest > 0
        match = np.abs(rest).sum(1) / np.sqrt(rest.shape[1]) / np.where(norm > 0, norm, 1)
        return OneBitCodes(np.packbits(signs, axis=1).view(np.uint64), norm, np.where(norm > 0, match, 1))

    def estimate(self, queries: np.ndarray, codes: OneBitCodes, surety: float) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products, queries by codes, and how far off they may be."""
        turned = queries @ self.turn
        d = turned.shape[1]
        low = turned.min(1, keepdims=True)
        step = np.maximum((turned.max(1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-30)
        level = np.rint((turned - low) / step).astype(np.uint8)
        picked = np.zeros((len(queries), len(codes.norm)), np.int32)
        for bit in range(QUERY_BITS):
            plane = np.zeros((len(queries), codes.words.shape[1] * 64), np.uint8)
            plane[:, :d] = level >> bit & 1
            plane = np.packbits(plane, axis=1).view(np.uint64)
            for k in range(plane.shape[1]):
                common = np.bitwise_count(plane[:, k, None] & codes.words[None, :, k])
                picked += np.left_shift(common, bit, dtype=np.int32)
        # The estimate is a line in the picked sum; one pass for each of its terms, in single precision.
        ones = np.bitwise_count(codes.words).sum(1, dtype=np.int64)
        scale = (codes.norm / codes.match / np.sqrt(d)).astype(np.float32)
        guess = picked * (2 * step).astype(np.float32)
        guess += (2 * low).astype(np.float32) * ones.astype(np.float32)
        guess -= turned.sum(1, keepdims=True).astype(np.float32)
        guess *= scale
        guess += (queries @ self.centre)[:, None].astype(np.float32)
        # Two independent errors: what the signs lose, and rounding the query to few bits.
        size = (turned**2).sum(1, keepdims=True).astype(np.float32)
        off = size * (np.maximum(0, 1 - codes.match**2) / max(1, d - 1)).astype(np.float32)
        off += (step**2 / 12).astype(np.float32)
        np.sqrt(off, out=off)
        off *= (surety * codes.norm / codes.match).astype(np.float32)
        return guess, off


def nearest_in_block(
    queries: np.ndarray, vectors: np.ndarray, rotation: Rotation, k: int, surety: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of each query: query places, candidate places and exact scores.

    The exact scores of a query's ``k`` best guesses set its bar: only vectors
    whose upper bound reaches the lowest of them are ranked. Some queries at a
    time share one matrix product over the vectors that any of them needs.
    """
    codes = rotation.encode(vectors)
    k = min(k, len(vectors))
    found = []
    for start in range(0, len(queries), 32):
        some = queries[start : start + 32]
        guess, off = rotation.estimate(some, codes, surety)
        likely = np.argpartition(guess, len(vectors) - k, axis=1)[:, len(vectors) - k :]
        bar = np.einsum("ij,ikj->ik", some, vectors[likely]).min(1, keepdims=True)
        reach = np.add(guess, off, out=guess) >= bar
        np.put_along_axis(reach, likely, True, axis=1)
        needed = np.flatnonzero(reach.any(0))
        rough = np.where(reach[:, needed], some @ vectors[needed].T, -np.inf)
        # A product's last digits depend on its shape: near ties stay in until each pair has its own sum.
        last = np.partition(rough, len(needed) - k, axis=1)[:, len(needed) - k, None]
        q, c = np.nonzero(rough >= last - 1e-9 * np.abs(last))
        c = needed[c]
        score = np.einsum("ij,ij->i", some[q], vectors[c])
        order = np.lexsort((c, -score, q))
        q, c, score = q[order], c[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[place < k] + start, c[place < k], score[place < k]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that take part in a search."""
    fine = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda v: v != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    surety: float = 2.5,
    sample: int = 10_000,
    query_block: int = 4096,
    vector_block: int = 16384,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest vectors but itself.

    Ties go to the smaller ``vec_id``. A larger ``surety`` widens the error
    bounds: fewer neighbours missed, more vectors ranked exactly. The centre
    comes from at most ``sample`` vectors; every vector is coded and searched.
    """
    everything = stored(usable(vectors), "vectors")
    drawn = everything.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()["embedding"]
    wanted = usable(queries)
    if not len(drawn):
        return wanted.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    length = int(drawn.map(len).mode()[0])
    rotation = Rotation.draw(np.stack([v for v in drawn if len(v) == length]))
    same_length = F.size("embedding") == length

    # Of equal vectors no more than the smallest k + 1 ids can be among a query's nearest.
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    classes = stored(
        everything.where(same_length)
        .withColumn("place", F.row_number().over(by_id))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")),
        "vector-classes",
    )
    asked = stored(wanted.where(same_length), "queries")
    query_blocks = max(1, -(-asked.count() // query_block))
    vector_blocks = max(1, -(-classes.count() // vector_block))
    left = asked.select(
        F.col("vec_id").alias("query_id"),
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks).cast("long")).alias("q"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long"))).alias("v"),
    )
    right = classes.select(
        "ids",
        "embedding",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("q"),
        F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(vector_blocks).cast("long")).alias("v"),
    )

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(block):
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        block = block.assign(first=block["ids"].str[0]).sort_values("first")
        q, c, score = nearest_in_block(
            np.stack(some["embedding"]), np.stack(block["embedding"]), rotation, k + 1, surety
        )
        return pd.DataFrame(
            {"query_id": some["query_id"].to_numpy()[q], "ids": block["ids"].to_numpy()[c], "score": score}
        )

    met = left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
    near = met.applyInPandas(search, "query_id long, ids array<long>, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
