"""Quality classifier: gradient-boosted trees over statistics of a document's text.

The trees grow on histograms of binned features in numpy. Fitted, a forest is
four flat arrays, and all documents of a batch walk it together, level by
level. Labels come from a bounded sample; every document is scored whole.

Rows without a document id are left out, labels that are null are ignored,
and a null text counts as empty. Where a document has several labels, each
counts as a row of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import doc_fold, read_table, texts_of

#: ASCII characters whose shares are features one by one.
SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_{|}~"
N_FEATURES = len(SIGNS) + 17


def statistics(text: bytes) -> np.ndarray:
    """What the classifier sees of a text: shares of characters, words and lines, never the words themselves."""
    out = np.zeros(N_FEATURES, np.float32)
    words, lines = text.split(), text.split(b"\n")
    if not words:
        return out
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    out[: len(SIGNS)] = counts[list(SIGNS)] / n
    seen = Counter(words)
    pairs = Counter(zip(words[:-1], words[1:]))
    kept = [line for line in lines if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    out[len(SIGNS) :] = (
        np.log1p(size),
        counts[65:91].sum() / size,
        counts[97:123].sum() / size,
        counts[48:58].sum() / size,
        counts[128:].sum() / size,
        counts[:32].sum() / size,
        lengths.mean(),
        lengths.std(),
        lengths.max(),
        len(seen) / n,
        len(seen) / n**0.8,
        max(seen.values()) / n,
        max(pairs.values(), default=0) / n,
        len(pairs) / n,
        len(set(kept)) / len(kept),
        np.log1p(n / len(kept)),
        sum(map(bytes.isupper, words)) / n,
    )
    return out


@dataclass
class Forest:
    """Complete binary trees of one depth: node ``k`` leads to ``2k + 1`` and ``2k + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, all rows and trees walked at once."""
        trees, depth = np.arange(len(self.leaf)), int(np.log2(self.leaf.shape[1]))
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(depth):
            value = np.take_along_axis(x, self.feature[trees, node], 1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.base + self.leaf[trees, node - (2**depth - 1)].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_forest(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, calm: float = 2.0
) -> Forest:
    """Boost trees on the logistic loss; ``calm`` damps leaves that few rows reach."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
    slots = binned + np.arange(x.shape[1]) * bins
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(y), base)
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1), np.float64)
    width = x.shape[1] * bins
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            n = 2**level
            at = ((node - (n - 1))[:, None] * width + slots).ravel()
            sums = [
                np.bincount(at, np.repeat(v, x.shape[1]), n * width).reshape(n, x.shape[1], bins).cumsum(2)
                for v in (slope, bend)
            ]
            s, b = sums
            rest_s, rest_b = s[:, :, -1:] - s, b[:, :, -1:] - b
            gain = s**2 / (b + calm) + rest_s**2 / (rest_b + calm) - s[:, :, -1:] ** 2 / (b[:, :, -1:] + calm)
            best = gain.reshape(n, -1).argmax(1)
            f, cut = best // bins, best % bins
            useful = (gain.reshape(n, -1).max(1) > 1e-9) & (cut < [len(edges[k]) for k in f])
            feature[tree, n - 1 : 2 * n - 1] = f
            threshold[tree, n - 1 : 2 * n - 1] = [
                edges[k][c] if ok else np.inf for k, c, ok in zip(f, cut, useful)
            ]
            own = node
            value = x[np.arange(len(y)), feature[tree, own]]
            node = 2 * own + 1 + (value > threshold[tree, own])
        last = node - inner
        leaf[tree] = rate * np.bincount(last, slope, inner + 1) / (np.bincount(last, bend, inner + 1) + calm)
        total += leaf[tree, last]
    return Forest(feature, threshold, leaf, base)


def document_statistics(texts: DataFrame, *labels: str) -> DataFrame:
    """The statistics of ``(doc_id, text, *labels)`` rows as packed 32-bit floats."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [statistics(t.as_buffer().to_pybytes()).tobytes() for t in batch.column("text")]
            kept = [batch.column(c) for c in ("doc_id", *labels)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(packed, pa.binary())], ["doc_id", *labels, "statistics"])

    kinds = dict(texts.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("doc_id", *labels)) + ", statistics binary"
    return texts.mapInArrow(compute, schema)


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> Forest:
    """Fit on at most ``sample`` labelled documents, chosen by the hash of their id.

    Without any labelled document every score is one half.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample)
    )
    rows = document_statistics(texts_of(documents).join(F.broadcast(chosen), "doc_id"), "label")
    rows = rows.orderBy("doc_id", "label", "statistics").toPandas()
    if not len(rows):
        return Forest(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), 0.0)
    x = np.frombuffer(b"".join(rows["statistics"]), np.float32).reshape(-1, N_FEATURES)
    return fit_forest(x, rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """``(doc_id, score)``: the probability that a document is of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack([statistics(t.as_buffer().to_pybytes()) for t in batch.column("text")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(forest.scores(x))], ["doc_id", "score"])

    return texts_of(documents).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from."""
    return doc_fold(doc_id, 3) == 1


def learn_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> Forest:
    return train_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out()))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents from the labels of two thirds of them."""
    documents = read_table(spark, tables_dir, "documents")
    return score_quality(documents, learn_quality(spark, documents, tables_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
