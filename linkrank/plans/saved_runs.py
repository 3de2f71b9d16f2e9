"""Stopped runs as bucketed tables, from which a restart goes on without moving pages or links.

A run is two catalog tables: ``{name}_pages`` with title, rank and finished
rounds, bucketed by title, and ``{name}_links`` with the resolved links,
bucketed by the page they start from. Both lie the way the rounds join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.extract import build_link_graph, page_count
from linkrank.operators.rank import RankGraph, iterate, rank_records
from linkrank.plans.jobs import dump_lines_of
from linkrank.session import stored


def _save(rows: DataFrame, table: str, key: str, buckets: int, mode: str) -> None:
    # One file a bucket, sorted, so that a join needs no sort either.
    rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode(mode).saveAsTable(table)


def save_run(graph: RankGraph, ranks: DataFrame, rounds: int, name: str, mode: str = "errorifexists") -> None:
    """Save a run stopped after ``rounds`` rounds under the catalog name ``name``, which may name a database."""
    pages = ranks.select("title", "rank", F.lit(rounds).alias("round"))
    _save(pages, f"{name}_pages", "title", graph.partitions, mode)
    _save(graph.edges, f"{name}_links", "src", graph.partitions, mode)


def load_run(spark: SparkSession, name: str) -> tuple[RankGraph, DataFrame, int]:
    """The graph, ranks and finished rounds of a saved run (0 rounds for one without pages)."""
    pages, links = spark.table(f"{name}_pages"), spark.table(f"{name}_links")
    buckets = spark.sql(f"DESCRIBE EXTENDED {name}_pages").where("col_name = 'Num Buckets'").first()["data_type"]
    graph = RankGraph(pages.select("title"), links, int(buckets), pages)
    return graph, pages.select("title", "rank"), pages.agg(F.max("round")).first()[0] or 0


def resume_run(spark: SparkSession, name: str, total_rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Finish a saved run: ``(title, rank)`` after ``total_rounds`` rounds in all.

    Rounds shuffle only what pages send if the session has as many shuffle
    partitions as the run had when it was saved.
    """
    graph, ranks, done = load_run(spark, name)
    for _, ranks in iterate(graph, ranks, damping, range(done + 1, total_rounds + 1)):
        pass
    return ranks


def rank_in_two_runs(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    name: str,
    stop_after: int = 4,
    total_rounds: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Rank a dump, stopping after ``stop_after`` rounds and going on from the tables saved under ``name``."""
    lines = dump_lines_of(spark, source)
    records = stored(build_link_graph(lines), "records")
    ranks, graph = rank_records(records, page_count(lines), stop_after, damping)
    save_run(graph, ranks, stop_after, name)
    return resume_run(spark, name, total_rounds, damping)
