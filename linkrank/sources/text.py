"""Line-numbered reading of plain text files.

Spark's text reader splits big files across tasks and gives no line
numbers. Each split knows its byte offset (``_metadata.file_block_start``)
and reads its lines in order, so a line's number is the count of lines in
earlier splits of its file plus its place within its own split. Only one
small row per split is aggregated; the lines themselves are never gathered.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _as_list(paths: str | list[str] | tuple[str, ...]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def split_paths(paths: str | list[str]) -> list[str]:
    """Comma-separated paths as a list; commas inside a ``{a,b}`` pattern stay."""
    return [p.strip() for one in _as_list(paths) for p in re.split(r",(?![^{}]*\})", one) if p.strip()]


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``(file, line_no, line)``, ``line_no`` 1-based.

    ``paths`` may mix files, folders and glob patterns.
    """
    raw = spark.read.schema("value STRING").text(_as_list(paths))
    rows = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    # Row ids are consecutive within a split; both reads of the files pack
    # the same splits into the same tasks, so the ids agree between them.
    blocks = rows.groupBy("file", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "file",
        "block",
        "first_id",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
    )
    # One row per file split.
    return rows.join(F.broadcast(blocks), ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("row_id") - F.col("first_id") + F.lit(1)).alias("line_no"),
        "line",
    )
