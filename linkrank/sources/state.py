"""Rank state tables: the graph with one rank per page, saved between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.schemas import SAVED_STATE, STATE
from linkrank.sources.text import _as_list


def write_graph(state: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a rank state ``(title, rank, links, ...)`` as a Parquet table.

    Links keep their order, repeats and empty strings; titles with tabs or
    delimiter-like text survive because every field is its own column.
    ``mode`` is a Spark save mode; by default existing output is an error.
    """
    state.write.mode(mode).parquet(path)


def read_graph(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Load a state table written by :func:`write_graph`."""
    return spark.read.schema(STATE).parquet(*_as_list(paths))


def read_saved_state(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Load a state table that also records the rounds it had finished."""
    return spark.read.schema(SAVED_STATE).parquet(*_as_list(paths))
