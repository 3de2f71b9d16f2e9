"""Whole ranking jobs, from dump or saved state to a written ranking.

Each job takes its input as paths of line tables or as a frame with a column
``line``, and output paths. It reads with declared schemas, writes its tables with a Spark save mode (existing output is an error unless
``mode="overwrite"``) and returns what it wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.extract import build_link_graph, page_count, reason_counts, validate_dump_lines
from linkrank.operators.graph import collapse_duplicate_titles, record_titles
from linkrank.operators.order import top_ranks
from linkrank.operators.pages import join_page_lines as whole_pages
from linkrank.operators.rank import (
    base_of,
    continue_ranks,
    damped_ranks,
    first_round,
    init_ranks,
    initial_rank,
    number_graph,
    prepare_graph,
    rank_by_number,
    rank_records,
    receive,
    spread,
    with_numbers,
    with_titles,
)
from linkrank.operators.redirects import follow_links, redirect_pages
from linkrank.session import materialize, stored
from linkrank.sources.dump import read_dump_lines, read_plain_text
from linkrank.sources.ranking_file import ranking_lines, read_ranks, write_ranks
from linkrank.sources.state import read_graph, read_saved_state, write_graph


def dump_lines_of(spark: SparkSession, source: str | list[str] | DataFrame) -> DataFrame:
    """The lines to work on: a frame as given, or the line tables at some paths."""
    return source if isinstance(source, DataFrame) else read_dump_lines(spark, source)


def refuse_existing(spark: SparkSession, path: str, mode: str) -> None:
    """Stop before any work when output exists that ``mode`` does not replace."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if mode != "overwrite" and files.exists(target):
        raise AnalysisException(f"{path} exists; use mode='overwrite' to replace it")


def build_graph_state(
    spark: SparkSession, source: str | list[str] | DataFrame, state_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, int]:
    """Extract the link graph and write the starting state table.

    ``N`` is counted in its own pass over all lines. The state holds one
    row per record (duplicate titles kept) with rank ``1/N``. Returns the
    state as read back from ``state_path``, and ``N``.
    """
    lines = dump_lines_of(spark, source)
    n = page_count(lines)
    write_graph(init_ranks(build_link_graph(lines), n), state_path, mode)
    return read_graph(spark, state_path), n


def quarantine_lines(
    spark: SparkSession, source: str | list[str] | DataFrame, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write lines that break the layout to ``{output_path}/lines``, with a reason each.

    ``{output_path}/reasons`` counts them per reason. Returns the lines read back.
    """
    validate_dump_lines(dump_lines_of(spark, source)).write.mode(mode).parquet(f"{output_path}/lines")
    flagged = spark.read.schema("dump_file STRING, line_no BIGINT, reason STRING").parquet(f"{output_path}/lines")
    reason_counts(flagged).write.mode(mode).parquet(f"{output_path}/reasons")
    return flagged


def join_page_lines(
    spark: SparkSession, source: str | list[str] | DataFrame, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write every finished page on one line, whatever lines it was spread over.

    ``{output_path}/text`` gets plain text files that :func:`rank_text_dump`
    takes as input, ``{output_path}/pages`` the same lines with where each page
    began. Returns those rows read back.
    """
    refuse_existing(spark, f"{output_path}/text", mode)
    pages = whole_pages(dump_lines_of(spark, source)).select("dump_file", "line_no", "place", "line")
    pages.write.mode(mode).parquet(f"{output_path}/pages")
    pages = spark.read.schema(pages.schema).parquet(f"{output_path}/pages")
    pages.select("line").write.mode(mode).text(f"{output_path}/text")
    return pages


def _ranked_from_state(
    spark: SparkSession,
    state: DataFrame,
    n: int,
    iterations: int,
    damping: float,
    partitions: int | None,
) -> DataFrame:
    records = state.select("title", "links")
    ranks, _ = rank_records(records, n, iterations, damping, partitions)
    return ranks


def rank_wiki(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    output_path: str,
    iterations: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> DataFrame:
    """The whole job: dump lines to every page's rank, as one sorted file.

    Writes ``{output_path}/graph`` (the starting state table) and
    ``{output_path}/ranks`` (one headerless ``title<TAB>rank`` file, best
    page first, ties by title). Returns ``(position, title, rank)`` read
    back from the ranking file.
    """
    refuse_existing(spark, f"{output_path}/ranks", mode)
    state, n = build_graph_state(spark, source, f"{output_path}/graph", mode)
    ranks = _ranked_from_state(spark, state, n, iterations, damping, partitions)
    write_ranks(ranks, f"{output_path}/ranks", mode)
    return read_ranks(spark, f"{output_path}/ranks")


def rank_text_dump(
    spark: SparkSession,
    input_paths: str | list[str],
    output_path: str,
    iterations: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
) -> DataFrame:
    """The whole job on raw XML text files: paths in, sorted ranking file out.

    ``input_paths`` may be files, folders and glob patterns, as a list or
    separated by commas. Writes and returns what :func:`rank_wiki` does.
    """
    return rank_wiki(spark, read_plain_text(spark, input_paths), output_path, iterations, damping, mode)


def write_top_ranks(ranks: DataFrame, path: str, k: int = 100, mode: str = "errorifexists") -> None:
    """Write the ``k`` best pages as one sorted ``title<TAB>rank`` file."""
    best = top_ranks(ranks, k).orderBy("position").coalesce(1)
    ranking_lines(best).write.mode(mode).text(path)


def rank_wiki_top(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    output_path: str,
    k: int = 100,
    iterations: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> DataFrame:
    """The whole job, keeping only the ``k`` best pages in the ranking file."""
    refuse_existing(spark, f"{output_path}/ranks", mode)
    state, n = build_graph_state(spark, source, f"{output_path}/graph", mode)
    ranks = _ranked_from_state(spark, state, n, iterations, damping, partitions)
    write_top_ranks(ranks, f"{output_path}/ranks", k, mode)
    return read_ranks(spark, f"{output_path}/ranks")


def checked_saved_state(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, int | None]:
    """Read a saved state, drop exact repeats and check it is consistent.

    Fails unless every row has the same ``round`` and titles are unique
    once exact repeats are dropped. Returns the pages ``(title, rank,
    links)`` and the saved round count (None for an empty state).
    """
    state = materialize(read_saved_state(spark, paths).distinct())
    check = (
        state.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("round").alias("lo"),
            F.max("round").alias("hi"),
        )
        .agg(F.max("rows").alias("rows"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .first()
    )
    if check["rows"] is None:
        return state.select("title", "rank", "links"), None
    if check["rows"] > 1:
        raise ValueError("saved state has a title with two different rows")
    if check["lo"] != check["hi"]:
        raise ValueError(f"saved state mixes rounds {check['lo']} and {check['hi']}")
    return state.select("title", "rank", "links"), int(check["lo"])


def resume_saved_state(
    spark: SparkSession,
    saved_paths: str | list[str],
    output_path: str,
    total_rounds: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> DataFrame:
    """Finish a stopped ranking from its saved state and write the ranking.

    Runs ``total_rounds`` minus the saved round count more rounds (none if
    it is already reached), with the saved links as each page's list.
    Writes ``{output_path}/ranks`` and returns it read back.
    """
    refuse_existing(spark, f"{output_path}/ranks", mode)
    pages, done = checked_saved_state(spark, saved_paths)
    left = max(0, total_rounds - (done or 0)) if done is not None else 0
    ranks = continue_ranks(
        pages.select("title", "links"), pages.select("title", "rank"), left, damping, partitions
    )
    write_ranks(ranks, f"{output_path}/ranks", mode)
    return read_ranks(spark, f"{output_path}/ranks")


def rank_with_restart(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    output_path: str,
    stop_after: int = 4,
    iterations: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> DataFrame:
    """Rank in two runs: stop after ``stop_after`` rounds, then resume.

    The first run writes the full state (title, rank, collapsed links,
    round) to ``{output_path}/state``; the second reads only that table and
    finishes the rounds, writing ``{output_path}/ranks`` as the whole job
    does. The result equals an uninterrupted run.
    """
    refuse_existing(spark, f"{output_path}/ranks", mode)
    state, n = build_graph_state(spark, source, f"{output_path}/graph", mode)
    ranks, graph = rank_records(state.select("title", "links"), n, stop_after, damping, partitions)
    stopped = graph.pages.join(ranks, "title").select(
        "title", "rank", "links", F.lit(stop_after).cast("int").alias("round")
    )
    write_graph(stopped, f"{output_path}/state", mode)
    return resume_saved_state(
        spark, f"{output_path}/state", output_path, iterations, damping, mode, partitions
    )


def rank_history(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    history_path: str,
    iterations: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> DataFrame:
    """Rank and keep every round: ``(round, title, rank)`` for rounds 1..k.

    Writes the collapsed pages once to ``{history_path}/pages`` and each
    round's ranks to ``{history_path}/ranks/round=k`` as soon as the round
    is done; the next round starts from the table just written. A run can
    restart from any finished round, see :func:`resume_history`. Overwriting
    replaces all rounds of an earlier run.
    """
    refuse_existing(spark, f"{history_path}/ranks", mode)
    lines = dump_lines_of(spark, source)
    n = page_count(lines)
    records = stored(build_link_graph(lines), "records")
    write_graph(
        collapse_duplicate_titles(records).select("title", "links"), f"{history_path}/pages", mode
    )

    def keep(k: int, ranks: DataFrame) -> DataFrame:
        return _keep_round(spark, history_path, k, ranks, mode if k == 1 else "append")

    rank_records(records, n, iterations, damping, partitions, on_round=keep)
    return read_history(spark, history_path)


def _keep_round(spark: SparkSession, history_path: str, k: int, ranks: DataFrame, mode: str) -> DataFrame:
    """Add one round to a history and read it back."""
    rows = ranks.select("title", "rank", F.lit(k).alias("round"))
    # Overwriting means the whole table here, not only the rounds that come again.
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy("round").parquet(f"{history_path}/ranks")
    return spark.read.schema("title STRING, rank DOUBLE").parquet(f"{history_path}/ranks/round={k}")


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """``(round, title, rank)`` for every round that a history holds."""
    kept = spark.read.schema("title STRING, rank DOUBLE, round INT").parquet(f"{history_path}/ranks")
    return kept.select("round", "title", "rank")


def resume_history(
    spark: SparkSession,
    history_path: str,
    output_path: str,
    after: int,
    iterations: int = 10,
    damping: float = 0.85,
    mode: str = "errorifexists",
) -> DataFrame:
    """Go on from round ``after`` of a history to round ``iterations``: ``(round, title, rank)``.

    The history is only read; the new rounds make one of their own at
    ``output_path``, with the same pages, so that it can be resumed in turn.
    """
    refuse_existing(spark, f"{output_path}/ranks", mode)
    ranks = read_history(spark, history_path).where(F.col("round") == after).select("title", "rank")
    if ranks.isEmpty():
        raise ValueError(f"{history_path} has no round {after}")
    pages = spark.read.schema("title STRING, links ARRAY<STRING>").parquet(f"{history_path}/pages")
    write_graph(pages, f"{output_path}/pages", mode)
    graph = prepare_graph(pages)
    ranks = _keep_round(spark, output_path, after, ranks, mode)
    for k in range(after + 1, iterations + 1):
        ranks = _keep_round(spark, output_path, k, spread(graph, ranks, damping), "append")
    return read_history(spark, output_path)


def _round_change(ranks: DataFrame, previous: DataFrame) -> DataFrame:
    prev = previous.select("title", F.col("rank").alias("previous"))
    return ranks.join(prev, "title").select(
        "title", "rank", F.abs(F.col("rank") - F.col("previous")).alias("change")
    )


def round_totals(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    partitions: int | None = None,
) -> DataFrame:
    """Per-round diagnostics ``(round, pages, total_rank, max_change)``.

    ``max_change`` is the largest change of any page's rank in the round,
    the rank before round 1 being ``1/N``. Each round's ranks are
    materialised once; its statistics are one aggregate over them joined
    with the round before, both partitioned alike.
    """
    lines = dump_lines_of(spark, source)
    n = page_count(lines)
    records = stored(build_link_graph(lines), "records")
    stats: list[DataFrame] = []
    previous: list[DataFrame] = []

    def measure(k: int, ranks: DataFrame) -> DataFrame:
        ranks = materialize(ranks)
        before = previous[-1] if previous else ranks.select(
            "title", F.lit(initial_rank(n)).alias("rank")
        )
        stats.append(
            _round_change(ranks, before).agg(
                F.lit(k).alias("round"),
                F.count(F.lit(1)).alias("pages"),
                F.sum("rank").alias("total_rank"),
                F.max("change").alias("max_change"),
            )
        )
        previous.append(ranks)
        return ranks

    rank_records(records, n, iterations, damping, partitions, on_round=measure)
    if not stats:
        return spark.createDataFrame([], "round INT, pages BIGINT, total_rank DOUBLE, max_change DOUBLE")
    return reduce(DataFrame.unionByName, stats)


def _settle(
    graph,
    previous: DataFrame,
    ranks: DataFrame,
    k: int,
    damping: float,
    tolerance: float,
    max_rounds: int,
) -> tuple[DataFrame, int]:
    """Run rounds until the largest change drops below ``tolerance``.

    ``ranks`` are the checkpointed ranks after round ``k`` and ``previous``
    the ranks before it. Every round is checkpointed, so each plan is one
    round deep and a run survives lost executors. A round keeps each page's
    rank of the round before beside the new one, so that the largest change
    takes no join; only that one number reaches the driver.
    """
    change = _round_change(ranks, previous).agg(F.max("change")).first()[0]
    while change is not None and change >= tolerance and k < max_rounds:
        k += 1
        before = ranks.select("title", F.col("rank").alias("previous"))
        ranks = materialize(damped_ranks(receive(graph, ranks, before), damping))
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("previous")))).first()[0]
    return ranks.select("title", "rank"), k


def rank_to_convergence(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    tolerance: float = 1e-6,
    max_rounds: int = 200,
    damping: float = 0.85,
    partitions: int | None = None,
) -> DataFrame:
    """Repeat rounds until no rank moves by ``tolerance`` or more.

    Stops after the first round whose largest change (against ``1/N``
    before round 1) is below ``tolerance``, or after ``max_rounds``.
    Returns ``(title, rank, rounds)``.
    """
    lines = dump_lines_of(spark, source)
    n = page_count(lines)
    records = stored(build_link_graph(lines), "records")
    graph, names = number_graph(collapse_duplicate_titles(records), partitions)
    start = graph.titles.select("title", F.lit(initial_rank(n)).alias("rank"))
    ranks = materialize(with_numbers(first_round(records, n, names.select("title"), damping), names))
    ranks, k = _settle(graph, start, ranks, 1, damping, tolerance, max_rounds)
    return with_titles(ranks, names).select("title", "rank", F.lit(k).cast("int").alias("rounds"))


def rank_later_dump(
    spark: SparkSession,
    earlier: str | list[str] | DataFrame,
    later: str | list[str] | DataFrame,
    relative_error: float = 1e-5,
    max_rounds: int = 1000,
    damping: float = 0.85,
) -> DataFrame:
    """Rank a new dump from the ranks of the one before, until they settle.

    Rounds stop once no rank moves by more than ``relative_error`` times the
    base value. What later rounds could still add to a page is then at most
    ``relative_error`` of its rank, because every page's settled rank is the
    sum of all base values that reach it. Returns ``(title, rank,
    previous_rank)`` for the pages of the later dump.
    """
    old_lines = dump_lines_of(spark, earlier)
    old_records = stored(build_link_graph(old_lines), "records")
    old = rank_by_number(old_records, page_count(old_lines), damping=damping)
    new_lines = dump_lines_of(spark, later)
    graph, names = number_graph(collapse_duplicate_titles(build_link_graph(new_lines)))
    known = names.join(old.withColumnRenamed("rank", "previous_rank"), "title", "left")
    known = stored(known.select(F.col("number").alias("title"), "previous_rank"), "previous-ranks")
    start = materialize(known.select("title", F.coalesce("previous_rank", F.lit(base_of(damping))).alias("rank")))
    ranks = materialize(spread(graph, start, damping))
    tolerance = relative_error * base_of(damping)
    ranks, _ = _settle(graph, start, ranks, 1, damping, tolerance, max_rounds)
    return with_titles(ranks.join(known, "title"), names).select("title", "rank", "previous_rank")


def rank_clean_links(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Rank with links read as readers follow them: ``(title, rank)``.

    Aliases and sections are cut off and one redirect is followed wherever
    that leads to a page; see :func:`linkrank.operators.redirects.follow_links`.
    """
    lines = dump_lines_of(spark, source)
    records = stored(build_link_graph(lines), "records")
    titles = stored(record_titles(records), "titles")
    redirects = stored(redirect_pages(lines), "redirects")
    followed = stored(follow_links(records, redirects, titles), "followed-records")
    ranks, _ = rank_records(followed, page_count(lines), iterations, damping)
    return ranks


def warm_start_ranks(
    spark: SparkSession,
    source: str | list[str] | DataFrame,
    previous_state_paths: str | list[str],
    tolerance: float = 1e-6,
    max_rounds: int = 200,
    damping: float = 0.85,
    partitions: int | None = None,
) -> DataFrame:
    """Update ranks for a new dump, starting from an earlier run's ranks.

    Pages of the new dump that the earlier state knows start from their
    saved rank, new pages from ``1/N``; pages since deleted are dropped.
    Rounds over the new collapsed graph then run until no rank moves by
    ``tolerance`` (the fixed point is the same as from a cold start, and
    is usually reached in fewer rounds). Returns ``(title, rank, rounds,
    warm)``, ``warm`` telling whether the page started from a saved rank.
    """
    lines = dump_lines_of(spark, source)
    n = page_count(lines)
    records = stored(build_link_graph(lines), "records")
    graph, names = number_graph(collapse_duplicate_titles(records), partitions)
    saved, _ = checked_saved_state(spark, previous_state_paths)
    saved = saved.select("title", F.col("rank").alias("saved"))
    start = names.join(saved, "title", "left").select(
        F.col("number").alias("title"),
        F.coalesce("saved", F.lit(initial_rank(n))).alias("rank"),
        F.col("saved").isNotNull().alias("warm"),
    )
    start = materialize(start)
    start_ranks = start.select("title", "rank")
    ranks = materialize(spread(graph, start_ranks, damping))
    ranks, k = _settle(graph, start_ranks, ranks, 1, damping, tolerance, max_rounds)
    return with_titles(ranks.join(start.select("title", "warm"), "title"), names).select(
        "title", "rank", F.lit(k).cast("int").alias("rounds"), "warm"
    )
