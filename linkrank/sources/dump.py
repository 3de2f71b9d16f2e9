"""Readers for page dumps: the line table and raw XML text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.schemas import DUMP_LINES, NAMESPACES
from linkrank.sources.text import _as_list, read_numbered_lines, split_paths


def read_page_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan dump line tables: one row per line, ``(dump_file, line_no, line)``.

    ``paths`` may list several Parquet files, folders and glob patterns. The
    schema is declared, never inferred. A null line comes back as ``''``;
    everything else is returned exactly as stored.
    """
    lines = spark.read.schema(DUMP_LINES).parquet(*_as_list(paths))
    return lines.select("dump_file", "line_no", F.coalesce("line", F.lit("")).alias("line"))


def read_dump_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan dump line tables as stored, null lines kept as null."""
    return spark.read.schema(DUMP_LINES).parquet(*_as_list(paths))


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw XML dump files, one row per text line, with line numbers.

    Gives the same ``(dump_file, line_no, line)`` rows as the line table, and
    every job takes such rows in place of input paths.
    """
    numbered = read_numbered_lines(spark, split_paths(paths))
    return numbered.select(F.col("file").alias("dump_file"), "line_no", "line")


def read_plain_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of raw dump files as ``(line)``, for ranking, which needs no line numbers.

    Takes files, folders and glob patterns, as a list or separated by commas.
    A line ends at ``\\n``, ``\\r`` or ``\\r\\n``.
    """
    return spark.read.schema("value STRING").text(split_paths(paths)).select(F.col("value").alias("line"))


def read_namespaces(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The wiki's namespace list ``(ns_id, prefix, is_content)``."""
    return spark.read.schema(NAMESPACES).parquet(*_as_list(paths))
