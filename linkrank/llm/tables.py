"""What the text operators share: reading texts, word splitting, bounded row filters."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but these blanks: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Positions held by one bitmap that Spark's bitmap_construct_agg builds.
BITMAP_BITS = 32768


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts_of(documents: DataFrame, *extra: str) -> DataFrame:
    """``(doc_id, text)`` of every document that has an id; a null text is empty.

    Other columns are left behind, so their names cannot clash with an
    operator's own. ``extra`` names columns to keep.
    """
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra,
    )


def doc_fold(doc_id: str, folds: int) -> Column:
    """Split documents into folds by the CRC-32 of their id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def key_filter(keys: DataFrame, key: str, bits: int = 1 << 26) -> DataFrame:
    """A set of keys as hashed bitmaps: at most ``bits / 8`` bytes however many keys there are."""
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    return (
        keys.select(
            F.floor(place / BITMAP_BITS).alias("_bucket"), (place % BITMAP_BITS).alias("_place")
        )
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_place").alias("_bitmap"))
    )


def maybe_in(rows: DataFrame, key: str, keys: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """Keep rows whose ``key`` may be among those of :func:`key_filter`.

    No row with a listed key is lost; a few others stay. The bitmaps are
    broadcast, which their fixed size allows, so ``rows`` does not move.
    """
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    offset = place % BITMAP_BITS
    byte = F.conv(
        F.hex(F.substring(F.col("_bitmap"), (F.floor(offset / 8) + 1).cast("int"), F.lit(1))), 16, 10
    ).cast("int")
    power = F.pow(F.lit(2), offset % 8).cast("int")
    return (
        rows.withColumn("_bucket", F.floor(place / BITMAP_BITS))
        .join(F.broadcast(keys), "_bucket")
        .where(byte.bitwiseAND(power) != 0)
        .select(*rows.columns)
    )


def tasks_for(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rice_bits(count: int, span: int) -> int:
    """Remainder bits of the Golomb-Rice code that suits ``count`` sorted values below ``span``."""
    return max(0, int(math.log2(max(1.0, 0.69 * span / max(1, count)))))


@contextmanager
def without_gc() -> Iterator[None]:
    """Spare a worker that keeps large dictionaries the collector's passes over them."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()
