"""Pages broken over several dump lines, put back on one line each.

A page may begin on one line and end thousands of lines later, and a dump file
may be larger than any task. Lines are therefore looked at in blocks of
neighbouring line numbers: within a block a window finds the tags around each
line, and one small row per block carries what is open from block to block. Only
pieces of pages that do end are moved and joined; pages that lie on one line
never leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.markup import line_text

OPEN, CLOSE = "<page>", "</page>"


def _up_to_close(text: Column) -> Column:
    return F.concat(F.substring_index(text, CLOSE, 1), F.lit(CLOSE))


def _clean(text: Column) -> Column:
    return F.translate(text, "\r\n", "")


def join_page_lines(lines: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """``(dump_file, line_no, place, line)``: every finished page on one line.

    A page runs from ``<page>`` to the next ``</page>`` of its file; if another
    ``<page>`` or the end of the file comes first, it is dropped. ``line_no``
    is the line on which it begins and ``place`` its place among the pages that
    begin there. Line ends inside a page are removed, and text outside pages
    is left out. A null line is empty.
    """
    split = lines.select(
        "dump_file", "line_no", F.split(line_text("line"), OPEN).alias("parts"), line_text("line").alias("line")
    )
    begun = split.select("dump_file", "line_no", F.posexplode("parts").alias("place", "part"))
    whole = begun.where((F.col("place") > 0) & F.contains("part", F.lit(CLOSE))).select(
        "dump_file", "line_no", "place", _clean(F.concat(F.lit(OPEN), _up_to_close(F.col("part")))).alias("line")
    )

    head, tail, opened = F.get("parts", F.lit(0)), F.element_at("parts", -1), F.size("parts") - 1
    closes = F.contains(head, F.lit(CLOSE))
    left_open = (opened > 0) & ~F.contains(tail, F.lit(CLOSE))
    tagged = (opened > 0) | closes
    rows = split.select(
        "dump_file",
        "line_no",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        tagged.alias("tagged"),
        F.when(tagged, F.struct("line_no", F.when(left_open, opened).alias("place"))).alias("state"),
        F.when(tagged, F.struct("line_no", closes.alias("closes"))).alias("tag"),
        # What the line adds to a page begun earlier, and to one that it leaves open.
        F.when(~tagged, F.col("line")).when(closes, _up_to_close(head)).alias("piece"),
        F.when(left_open, F.concat(F.lit(OPEN), tail)).alias("start"),
    )
    blocks = rows.groupBy("dump_file", "block").agg(F.max("state").alias("state"), F.min("tag").alias("tag"))
    by_file = Window.partitionBy("dump_file")
    before = by_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = by_file.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "dump_file", "block",
        F.last("state", ignorenulls=True).over(before).alias("earlier"),
        F.last("tag", ignorenulls=True).over(after).alias("later"),
    )
    in_block = Window.partitionBy("dump_file", "block")
    before = in_block.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    after = in_block.orderBy(F.desc("line_no")).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("before", F.last("state", ignorenulls=True).over(before))
        .withColumn("after", F.last("tag", ignorenulls=True).over(after))
        .join(blocks, ["dump_file", "block"])
        .withColumn("before", F.coalesce("before", "earlier"))
        .withColumn("ends_later", F.coalesce("after.closes", "later.closes", F.lit(False)))
    )
    # The tag that ends an earlier page is on this line, or further on where this line has none.
    inside = F.col("before.place").isNotNull() & F.when(F.col("tagged"), F.col("tag.closes")).otherwise(F.col("ends_later"))
    earlier = F.when(inside, F.struct(F.col("before.line_no").alias("begun"), "before.place", F.col("piece").alias("text")))
    own = F.when(
        F.col("start").isNotNull() & F.col("ends_later"),
        F.struct(F.col("line_no").alias("begun"), "state.place", F.col("start").alias("text")),
    )
    pieces = placed.select("dump_file", "line_no", F.explode(F.array_compact(F.array(earlier, own))).alias("of"))
    joined = pieces.groupBy("dump_file", F.col("of.begun").alias("begun"), F.col("of.place").alias("place")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "of.text"))).alias("pieces")
    )
    broken = joined.select(
        "dump_file", F.col("begun").alias("line_no"), "place", _clean(F.array_join("pieces.text", "")).alias("line")
    )
    return whole.unionByName(broken)
