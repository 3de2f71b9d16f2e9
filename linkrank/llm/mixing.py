"""Mixing sources to target weights by cutting randomly ordered prefixes.

Every document gets a hash-random key. Documents are range-sorted by source
and key, so a large source spreads over many tasks, and distributed prefix
sums of their sizes tell where each document stands in its source. A source
whose budget is larger than itself runs through whole epochs first; the last
epoch is cut exactly where the budget ends, inside a document if need be.

Sizes are word counts. Documents without an id are left out; documents
without words take no part but are reported with nothing taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import WORD, key_filter, maybe_in, read_table, tasks_for, texts_of
from linkrank.session import stored


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for sources in code point order, null last, repeating ``cycle``.

    ``sources`` has one row per source, so one task can number them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source", F.get(weights, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Words wanted of each source: ``(source, source_size, target)``.

    All sources together get ``share`` of the total size, split by weight. A
    target stops at ``max_epochs`` times its source's size, and what it leaves
    goes to the others by weight, until none is above.
    """
    both = stored(
        sizes.alias("s")
        .join(weights.alias("w"), F.expr("s.source <=> w.source"))
        .select("s.source", "source_size", "weight", (F.col("source_size") * max_epochs).alias("most")),
        "sources",
    )
    level = 0.0
    while True:
        # The amount per unit of weight only rises, and with it the set of full sources.
        full = F.col("most") <= F.col("weight") * level
        left, weight = both.agg(
            F.sum("source_size") * share - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        following = left / weight if weight else float("inf")
        if not weight or following <= level * (1 + 1e-12):
            break
        level = following
    target = F.least(F.col("most"), F.col("weight") * (level if weight else float("inf")))
    return both.select("source", "source_size", F.when(F.col("most") > 0, target).otherwise(0.0).alias("target"))


def _running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Prefix sums within a task's stretch of each source, carried from batch to batch."""
    part, source, total = TaskContext.get().partitionId(), None, 0
    for rows in batches:
        if not len(rows):
            continue
        names = rows["source"].to_numpy()
        known = rows["source"].notna().to_numpy()
        starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) & (known[1:] | known[:-1])])
        sums = np.cumsum(rows["size"].to_numpy())
        first = names[0] if known[0] else None
        carried = total if source == (first,) else 0
        base = np.r_[-carried, sums[starts[1:] - 1]]
        up_to = sums - np.repeat(base, np.diff(np.r_[starts, len(rows)]))
        source, total = (names[-1] if known[-1] else None,), int(up_to[-1])
        yield rows.assign(part=part, up_to=up_to)


def mix(
    documents: DataFrame,
    weights: DataFrame | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """``(doc_id, size, source, source_size, target, taken)`` of every document.

    ``taken`` counts the words the mix takes of a document, repeats included;
    over a source they add up to its target, rounded to whole words. The same
    rows and seed give the same mix. Equal rows are interchangeable.
    ``weights`` has one row per source and defaults to 1, 2, 3, repeating.
    """
    spark = documents.sparkSession
    sized = texts_of(documents, F.col("source").cast("string").alias("source")).select(
        "doc_id",
        "source",
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"),
    )
    placed = stored(
        stored(sized, "sizes")
        .repartitionByRange(tasks_for(spark), "source", "key", "doc_id", "size")
        .sortWithinPartitions("source", "key", "doc_id", "size")
        .mapInPandas(_running, "doc_id long, source string, size long, key long, part int, up_to long"),
        "placed",
    )
    stretches = placed.groupBy("source", "part").agg(F.sum("size").alias("stretch"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("source", "part", F.coalesce(F.sum("stretch").over(earlier), F.lit(0)).alias("before"))
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights or cycled_weights(sizes.select("source")), share, max_epochs)
    plan = stretches.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        "s.source", "s.part", "s.before", "t.source_size", "t.target"
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    start = F.col("before") + F.col("up_to") - F.col("size")
    rest = budget - epochs * F.col("source_size") - start
    return (
        placed.alias("p")
        .join(plan.alias("q"), F.expr("p.source <=> q.source AND p.part = q.part"))
        .select(
            "doc_id",
            "size",
            "p.source",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken"),
        )
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents: each once per time it is taken, the one at the cut shortened to its share."""
    source = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
    taken = stored(mix(documents, **options).select("doc_id", source("source").alias("source"), "size", "taken"), "taken")
    repeated = stored(taken.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    # A document's own columns travel in one, so that no name clashes.
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    once = packed.join(taken.where("taken > 0").join(repeated, "doc_id", "left_anti"), "doc_id")
    # Rows that share an id are numbered, so that each gets what was taken of one; those of equal size can swap.
    alike = ["doc_id", "source", "size"]
    rows = (
        maybe_in(packed, "doc_id", key_filter(repeated, "doc_id"))
        .join(repeated, "doc_id", "left_semi")
        .withColumn("source", source("row.source"))
        .withColumn("size", F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(WORD)).cast("long"))
        .withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy("row.text")))
    )
    places = taken.join(repeated, "doc_id", "left_semi").withColumn(
        "place", F.row_number().over(Window.partitionBy(*alike).orderBy("taken"))
    )
    both = once.unionByName(rows.join(places.where("taken > 0"), [*alike, "place"]).drop("place"))
    full = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    words = F.array_repeat(F.lit(None).cast("int"), full)
    copies = F.when(rest > 0, F.concat(words, F.array(rest))).otherwise(words)
    stripped = F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", "")
    pieces = F.split(stripped, rf"(?<=[\x20\x09-\x0D])(?={WORD})")
    shortened = F.array_join(F.slice(pieces, F.lit(1), F.col("words")), "")
    text = F.when(F.col("words").isNull(), F.col("row.text")).otherwise(shortened)
    taken_rows = both.select("row", F.explode(copies).alias("words"))
    return taken_rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an even-handed mix of all documents takes of each, with weights 1, 2, 3 over the sources."""
    return mix(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
