"""Approximate summaries that avoid a full sort or an exact distinct set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import stored

# The quantiles reported for the final rank distribution.
RANK_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_targets(edges: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """One row ``targets``: a HyperLogLog++ estimate of distinct ``dst``.

    Each task keeps a fixed-size sketch, so memory does not grow with the
    number of targets.
    """
    return edges.agg(F.approx_count_distinct("dst", relative_error).cast("long").alias("targets"))


def heavy_targets(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Targets with at least ``share`` of all link occurrences, and counts.

    Counts come from one aggregation with a partial count in every task; a
    target linked from most pages therefore costs one row per task. The
    total is a one-number aggregate of the same counts.
    """
    counts = edges.groupBy(F.col("dst").alias("target")).agg(F.count(F.lit(1)).alias("links"))
    counts = stored(counts, "target-counts")
    total = counts.agg(F.sum("links")).first()[0] or 0
    return counts.where(F.col("links") >= F.lit(share * total))


def approx_rank_quantiles(
    ranks: DataFrame, quantiles: tuple[float, ...] = RANK_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """``(q, rank)`` per quantile, each rank a real page's rank.

    Greenwald-Khanna summaries per task, merged; the place of the returned
    rank is within ``1/accuracy`` of the exact quantile's place.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = ranks.agg(F.percentile_approx("rank", qs, accuracy).alias("ranks"))
    pairs = est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("ranks").alias("rank"))).alias("p"))
    return pairs.select(F.col("p.q").alias("q"), F.col("p.rank").alias("rank")).where(
        F.col("rank").isNotNull()
    )
