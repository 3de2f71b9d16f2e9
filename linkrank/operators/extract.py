"""From dump lines to link records: narrow, per-line work with no shuffle.

Every operator here keeps the columns it is given and adds or filters, so
callers can carry ``dump_file`` and ``line_no`` along or drop them early and
let column pruning keep the scan narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import markup as M


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Keep lines that are neither null nor empty; lines of blanks stay."""
    return lines.where(M.is_counted_line("line"))


def count_pages(lines: DataFrame) -> DataFrame:
    """One row ``n``: the number of non-empty lines, the page count of ranking.

    Header, blank, untitled and repeated lines all count. A global count
    with a partial count per task.
    """
    return lines.agg(F.count_if(M.is_counted_line("line")).cast("long").alias("n"))


def page_count(lines: DataFrame) -> int:
    """The page count as a Python int, computed in its own pass."""
    return int(count_pages(lines).first()["n"])


def extract_titles(lines: DataFrame) -> DataFrame:
    """Add ``title``: the last title element of the line, null without one."""
    return lines.withColumn("title", M.title_of("line"))


def extract_text_bodies(lines: DataFrame) -> DataFrame:
    """Add ``bodies``: every text element body of the line, in order."""
    return lines.withColumn("bodies", M.bodies_of("line"))


def extract_links(lines: DataFrame) -> DataFrame:
    """Add ``links``: every link target of the line's bodies, in order."""
    return lines.withColumn("links", M.links_of("line"))


def drop_untitled(titled: DataFrame) -> DataFrame:
    """Keep rows whose ``title`` is neither null nor empty."""
    return titled.where(F.col("title") != F.lit(""))


def build_link_graph(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One adjacency record ``(title, links)`` per titled line.

    Pages without links are kept with an empty array; records sharing a
    title stay separate. ``keep`` names input columns to carry along, such
    as ``dump_file`` and ``line_no``. Links are only extracted for lines
    that have a title.
    """
    titled = drop_untitled(lines.select(*keep, "line", M.title_of("line").alias("title")))
    return titled.select(*keep, "title", M.links_of("line").alias("links"))


# Reasons a line breaks the one-page-per-line layout, in order of precedence.
REASONS = ("null", "empty", "blank", "no_title", "empty_title", "several_titles", "no_text")


def line_problem(line: str = "line", titles: F.Column | None = None) -> F.Column:
    """The first layout problem of a line, or null for a well-formed page.

    ``titles`` are the line's title matches, if they have been found already.
    """
    text = F.col(line)
    titles = M.title_matches(text) if titles is None else titles
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == F.lit(""), F.lit("empty"))
        .when(M.is_blank(text), F.lit("blank"))
        .when(F.size(titles) == 0, F.lit("no_title"))
        .when(F.try_element_at(titles, F.lit(-1)) == F.lit(""), F.lit("empty_title"))
        .when(F.size(titles) >= 2, F.lit("several_titles"))
        .when(F.size(M.bodies_of(text)) == 0, F.lit("no_text"))
    )


def validate_dump_lines(lines: DataFrame) -> DataFrame:
    """Flagged lines ``(dump_file, line_no, reason)``, one per broken line.

    Reads the raw line, nulls included. Flagging removes nothing from the
    ranking input.
    """
    flagged = lines.select("dump_file", "line_no", line_problem("line").alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def reason_counts(flagged: DataFrame) -> DataFrame:
    """How many lines were flagged for each reason."""
    return flagged.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
