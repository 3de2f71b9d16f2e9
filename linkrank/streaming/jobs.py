"""Structured Streaming jobs over dump lines that arrive as files.

Lines land as Parquet files in a folder; a stream picks up new files in
micro-batches. Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off. Sinks are exactly-once: the file
sink commits through its own log, and ``foreachBatch`` writers put each
batch in a folder named by its batch id and overwrite it, so a replayed
batch replaces its own output instead of adding to it.

Each line is judged on its own, as in the batch jobs, so per-line work
needs no state. Of the jobs that need all lines seen so far, the page count
keeps Spark's streaming state, the wanted pages merge each batch into totals
per target, and the ranking reads the accumulated graph table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.markup import is_counted_line
from linkrank.operators.extract import build_link_graph, validate_dump_lines
from linkrank.operators.graph import link_edges
from linkrank.operators.rank import rank_records
from linkrank.schemas import DUMP_LINES
from linkrank.sources.ranking_file import read_ranks, write_ranks

GRAPH_SCHEMA = "dump_file STRING, line_no BIGINT, title STRING, links ARRAY<STRING>"
COUNT_SCHEMA = "counted BIGINT"


def dump_line_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of dump line rows from Parquet files landing in ``folder``.

    ``file_pattern`` keeps only matching file names; ``max_files_per_trigger``
    bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(DUMP_LINES)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def stream_count_pages(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep ``n``, the count of non-empty lines, current in ``table``.

    A global streaming aggregation: its one-row state lives in the state
    store, so every row counts once however batches fall. After each batch
    the whole (one-row) result replaces ``table``.
    """
    counts = lines.agg(F.count_if(is_counted_line("line")).cast("long").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _finish(_run(writer, available_now), wait)


def stream_link_graph(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append each batch's link records ``(dump_file, line_no, title, links)``.

    Stateless per-line extraction into a Parquet file sink.
    """
    records = build_link_graph(lines, keep=("dump_file", "line_no"))
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    return _finish(_run(writer, available_now), wait)


def stream_validate_lines(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append each batch's flagged lines ``(dump_file, line_no, reason)``."""
    flagged = validate_dump_lines(lines)
    writer = (
        flagged.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    return _finish(_run(writer, available_now), wait)


def _accumulate(batch: DataFrame, batch_id: int, graph_root: str) -> None:
    """Write one batch's records and line count under its batch id."""
    batch = batch.persist()
    records = build_link_graph(batch, keep=("dump_file", "line_no"))
    records.write.mode("overwrite").parquet(f"{graph_root}/records/batch={batch_id}")
    counted = batch.agg(F.count_if(is_counted_line("line")).cast("long").alias("counted"))
    counted.write.mode("overwrite").parquet(f"{graph_root}/counts/batch={batch_id}")
    batch.unpersist()


def accumulated_records(spark: SparkSession, graph_root: str) -> DataFrame:
    """All records written so far by :func:`_accumulate`."""
    return spark.read.schema(GRAPH_SCHEMA).parquet(f"{graph_root}/records")


def accumulated_count(spark: SparkSession, graph_root: str) -> int:
    """``N`` over all lines seen so far: a sum of one number per batch."""
    total = spark.read.schema(COUNT_SCHEMA).parquet(f"{graph_root}/counts").agg(F.sum("counted"))
    return int(total.first()[0] or 0)


def _merge_wanted(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Add one batch to the totals per target; returns the targets that no title seen so far equals.

    A sender counts once for a target however many records it has, so a
    batch whose titles came before looks up what those linked to. No other
    earlier links are read.
    """
    spark = batch.sparkSession

    def kept(name: str, rows: DataFrame) -> DataFrame:
        """Write the batch's part of a state table; returns the parts of all batches up to this one."""
        rows.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        parts = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        return parts.where(F.col("batch") <= batch_id)

    records = build_link_graph(batch).persist()
    pairs = link_edges(records).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    pairs = kept("pairs", pairs)
    titles = kept("titles", records.select("title").distinct())
    records.unpersist()
    is_new = F.col("batch") == batch_id
    added = pairs.where(is_new).select("src", "dst", "links")
    again = titles.where(is_new).join(titles.where(~is_new), "title", "left_semi").select(F.col("title").alias("src"))
    counted = F.lit(1)
    if not again.isEmpty():
        known = pairs.where(~is_new).join(again, "src", "left_semi").select("src", "dst").distinct()
        added = added.join(known.withColumn("known", F.lit(1)), ["src", "dst"], "left")
        counted = F.lit(1) - F.coalesce("known", F.lit(0))
    totals = added.select(F.col("dst").alias("target"), "links", counted.cast("long").alias("pages"))
    before = latest_published(spark, out, batch_id)
    if before is not None:
        totals = totals.unionByName(spark.read.schema(totals.schema).parquet(f"{out}/totals/batch={before}"))
    totals = totals.groupBy("target").agg(F.sum("links").alias("links"), F.sum("pages").alias("pages"))
    totals = kept("totals", totals).where(is_new).select("target", "links", "pages")
    return totals.join(titles, totals["target"] == titles["title"], "left_anti")


def stream_wanted_pages(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Refresh the wanted-pages list after every batch.

    Totals per target, over everything seen so far, are kept in
    ``{out}/totals`` and grow by each batch's links; the list goes to
    ``{out}/wanted/batch=<id>``. A target drops out as soon as a record
    with its title arrives, in whichever batch.
    """
    spark = lines.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        wanted = _merge_wanted(batch, batch_id, out)
        wanted.write.mode("overwrite").parquet(f"{out}/wanted/batch={batch_id}")
        _publish(spark, out, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _finish(_run(writer, available_now), wait)


def stream_rank_refresh(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    iterations: int = 10,
    damping: float = 0.85,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Re-rank all lines seen so far after every batch and publish the file.

    The batch's records and line count go to ``{out}/graph``; the ranking
    over the accumulated graph, with ``N`` over all lines, is written as a
    sorted ``title<TAB>rank`` file to ``{out}/rankings/batch=<id>``.
    """
    spark = lines.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _accumulate(batch, batch_id, f"{out}/graph")
        records = accumulated_records(spark, f"{out}/graph").select("title", "links")
        n = accumulated_count(spark, f"{out}/graph")
        ranks, _ = rank_records(records, n, iterations, damping)
        write_ranks(ranks, f"{out}/rankings/batch={batch_id}", mode="overwrite")
        _publish(spark, out, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _finish(_run(writer, available_now), wait)


def _publish(spark: SparkSession, out: str, batch_id: int) -> None:
    """Record that batch ``batch_id`` finished writing its published result.

    Readers only look at batches with such a marker, so a batch that failed
    half way is never read.
    """
    marker = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    marker.write.mode("overwrite").parquet(f"{out}/published/batch={batch_id}")


def latest_published(spark: SparkSession, out: str, before: int | None = None) -> int | None:
    """The highest batch id with a published result, or None; with ``before``, only lower ids count."""
    try:
        markers = spark.read.schema("batch_id BIGINT").parquet(f"{out}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        markers = markers.where(markers["batch_id"] < before)
    return markers.agg(F.max("batch_id")).first()[0]


def published_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The latest ranking file published by :func:`stream_rank_refresh`."""
    batch_id = latest_published(spark, out)
    if batch_id is None:
        return spark.createDataFrame([], "position BIGINT, title STRING, rank DOUBLE")
    return read_ranks(spark, f"{out}/rankings/batch={batch_id}")


def published_wanted(spark: SparkSession, out: str) -> DataFrame:
    """The latest wanted-pages list published by :func:`stream_wanted_pages`."""
    batch_id = latest_published(spark, out)
    if batch_id is None:
        return spark.createDataFrame([], "target STRING, links BIGINT, pages BIGINT")
    return spark.read.schema("target STRING, links BIGINT, pages BIGINT").parquet(
        f"{out}/wanted/batch={batch_id}"
    )
