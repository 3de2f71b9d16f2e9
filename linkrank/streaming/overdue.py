"""Alerts for link targets that stay missing, kept current while dump lines stream in.

Spark's streaming state holds, for every title met so far, since when it has
been wanted and whether it is a page. A batch brings out only the titles that it
changed. Those still missing are filed under the day on which they fall due;
once the clock of the dump passes that day, only its file is read. Nothing of
earlier batches is read otherwise.

Everything written only ever moves one way: a page stays a page, and a target
can only turn out to be wanted for longer. Lines may therefore arrive in any
order, and none comes too late.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.functions.markup import line_text
from linkrank.operators.extract import build_link_graph
from linkrank.streaming.jobs import _finish, _publish, _run, latest_published

TIMESTAMP_PATTERN = r"<timestamp>(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)</timestamp>"
ALERTS = "target STRING, wanted_since TIMESTAMP, cancelled BOOLEAN, batch BIGINT"
PENDING = "target STRING, wanted_since TIMESTAMP, batch BIGINT, due_day DATE"
CLOCK = "time TIMESTAMP, batch BIGINT"


def latest_time(line: str = "line") -> Column:
    """The latest valid revision time on a line, null without one."""
    found = F.regexp_extract_all(line_text(line), F.lit(TIMESTAMP_PATTERN), 1)
    return F.array_max(F.transform(found, lambda t: F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))))


def title_sightings(lines: DataFrame) -> DataFrame:
    """``(title, wanted_since, is_page, time)``: one row for a record's own title, one for each title it links to."""
    records = build_link_graph(lines.withColumn("time", latest_time()), keep=("time",))
    row = lambda title, since, is_page: F.struct(
        title.alias("title"), since.alias("wanted_since"), F.lit(is_page).alias("is_page"), F.col("time").alias("time")
    )
    targets = F.filter(F.array_distinct("links"), lambda t: t != F.lit(""))
    own = F.array(row(F.col("title"), F.lit(None).cast("timestamp"), True))
    return records.select(F.inline(F.concat(own, F.transform(targets, lambda t: row(t, F.col("time"), False)))))


def _clock_before(spark: SparkSession, out: str, batch_id: int) -> datetime | None:
    if not batch_id:
        return None
    clocks = spark.read.schema(CLOCK).parquet(f"{out}/clock")
    return clocks.where(F.col("batch") < batch_id).agg(F.max("time")).first()[0]


def stream_overdue_pages(
    lines: DataFrame, out: str, checkpoint: str, days: int = 30, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Raise an alert for a target wanted for ``days`` days while no page has its title; a page cancels it.

    The clock is the latest time of all records so far. Each batch writes
    the alerts it raises and cancels to ``{out}/alerts/batch=<id>``;
    :func:`open_alerts` tells which stand.
    """
    spark = lines.sparkSession
    due = F.col("wanted_since") + F.make_dt_interval(F.lit(days))
    titles = title_sightings(lines).groupBy("title").agg(
        F.min("wanted_since").alias("wanted_since"), F.max("is_page").alias("is_page"), F.max("time").alias("time")
    )

    def update(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        before = _clock_before(spark, out, batch_id)
        now = max(filter(None, [before, changed.agg(F.max("time")).first()[0]]), default=None)
        clock = spark.createDataFrame([(now,)], "time TIMESTAMP")
        clock.write.mode("overwrite").parquet(f"{out}/clock/batch={batch_id}")

        wanted = changed.where("wanted_since IS NOT NULL").select(F.col("title").alias("target"), "wanted_since", "is_page")
        missing = wanted.where("NOT is_page").select("target", "wanted_since", F.to_date(due).alias("due_day"))
        # By day, so that a day has few files, and by target within it, so that a busy day has more than one task.
        missing = missing.repartitionByRange("due_day", "target")
        missing.write.mode("overwrite").partitionBy("due_day").parquet(f"{out}/pending/batch={batch_id}")
        # What fell due since the last batch, and what this one found to be due already.
        pending = spark.read.schema(PENDING).parquet(f"{out}/pending").where(F.col("batch") <= batch_id)
        fallen = F.col("due_day") >= F.to_date(F.lit(before)) if before else F.lit(True)
        raised = pending.where((fallen | (F.col("batch") == batch_id)) & (F.col("due_day") <= F.to_date(F.lit(now))) & (due <= F.lit(now)))
        alerts = raised.select("target", "wanted_since", F.lit(False).alias("cancelled")).unionByName(
            wanted.where("is_page").select("target", "wanted_since", F.lit(True).alias("cancelled"))
        )
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        _publish(spark, out, batch_id)
        changed.unpersist()

    writer = titles.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    return _finish(_run(writer, available_now), wait)


def open_alerts(spark: SparkSession, out: str) -> DataFrame:
    """``(target, wanted_since)`` of the alerts that stand after the last finished batch."""
    last = latest_published(spark, out)
    if last is None:
        return spark.createDataFrame([], "target STRING, wanted_since TIMESTAMP")
    alerts = spark.read.schema(ALERTS).parquet(f"{out}/alerts").where(F.col("batch") <= last)
    by_target = alerts.groupBy("target").agg(F.min("wanted_since").alias("wanted_since"), F.max("cancelled").alias("cancelled"))
    return by_target.where("NOT cancelled").select("target", "wanted_since")
