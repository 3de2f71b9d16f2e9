"""The ranking as text: ``title<TAB>rank`` lines, best page first.

No header, quoting or escaping. A title cannot hold a line break (the title
pattern stops at one) but may hold a tab, so a reader splits each line at its
last tab. Ranks are printed with Java's shortest round-trip form, which
parses back to the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.order import sorted_with_positions
from linkrank.sources.text import read_numbered_lines


def ranking_lines(positioned: DataFrame) -> DataFrame:
    """One ``value`` text column per page, in the frame's row order."""
    return positioned.select(
        F.concat_ws("\t", F.col("title"), F.col("rank").cast("string")).alias("value")
    )


def write_ranks(
    ranks: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = True,
    reliable: bool = True,
) -> DataFrame:
    """Sort ``(title, rank)`` and write it as TSV; returns the positioned rows.

    The sort runs in parallel and is materialised first. With
    ``single_file`` one task then streams the sorted partitions, in order,
    into a single part file, as a one-file ranking requires; otherwise each
    partition writes its own part file, and part names follow the order.
    ``mode`` is a Spark save mode: by default existing output is an error,
    ``"overwrite"`` replaces it.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"a ranking is written whole, not with mode {mode!r}")
    positioned = sorted_with_positions(ranks, reliable)
    lines = ranking_lines(positioned)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)
    return positioned


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking file back as ``(position, title, rank)``.

    The position is the line's place across the part files in name order.
    """
    numbered = read_numbered_lines(spark, path)
    files = numbered.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part file.
    files = files.select("file", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    rank_text = F.substring_index(F.col("line"), "\t", -1)
    title = F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)")
    return numbered.join(F.broadcast(files), "file").select(
        (F.col("before") + F.col("line_no")).alias("position"),
        title.alias("title"),
        rank_text.cast("double").alias("rank"),
    )
