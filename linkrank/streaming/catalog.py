"""Streaming jobs as functions of ``(spark, tables_dir)``.

The dump line table in ``tables_dir`` is read as a file stream and run to
the end of the available input; each function returns the job's final
published state. Output and checkpoints go to a fresh folder beside the
session's checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import scratch_path
from linkrank.streaming import jobs as J
from linkrank.streaming import overdue as O


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A stream reads folders; as a pattern the path matches a table in one file as well.
    return J.dump_line_stream(spark, f"{tables_dir.rstrip('/')}/dump_lines.parque[t]")


def stream_count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-count")
    J.stream_count_pages(_lines(spark, tables_dir), f"{out}/count", f"{out}/checkpoint")
    return spark.read.schema("n BIGINT").parquet(f"{out}/count")


def stream_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-graph")
    J.stream_link_graph(_lines(spark, tables_dir), f"{out}/graph", f"{out}/checkpoint")
    return spark.read.schema(J.GRAPH_SCHEMA).parquet(f"{out}/graph")


def stream_validate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-quarantine")
    J.stream_validate_lines(_lines(spark, tables_dir), f"{out}/quarantine", f"{out}/checkpoint")
    return spark.read.schema("dump_file STRING, line_no BIGINT, reason STRING").parquet(
        f"{out}/quarantine"
    )


def stream_wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-wanted")
    J.stream_wanted_pages(_lines(spark, tables_dir), out, f"{out}/checkpoint")
    return J.published_wanted(spark, out)


def stream_rank_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-ranks")
    J.stream_rank_refresh(_lines(spark, tables_dir), out, f"{out}/checkpoint")
    return J.published_ranking(spark, out)


def stream_overdue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-overdue")
    O.stream_overdue_pages(_lines(spark, tables_dir), out, f"{out}/checkpoint")
    return O.open_alerts(spark, out)
