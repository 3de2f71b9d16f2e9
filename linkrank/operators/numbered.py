"""The link graph with numbers for titles, for jobs that walk it many times.

Numbers are short and fixed in size, so rounds move little and aggregate in
place. They say nothing about order or content; results name pages by title.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import default_partitions, stored


@dataclass
class NumberedGraph:
    """``titles`` holds ``(id, title)`` and ``links`` the distinct ``(a, b)``, a linking to another page b."""

    titles: DataFrame
    links: DataFrame

    def neighbours(self) -> DataFrame:
        """Each pair of linked pages once, ``a < b``, whichever links to the other."""
        return self.links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def number_pages(pages: DataFrame) -> NumberedGraph:
    """Number collapsed ``(title, links)`` pages; links to themselves and to missing pages are left out.

    The same titles get the same order whatever order they came in. The tables
    are stored, so that the joins can split a target that most pages link to.
    """
    # Spread by a hash first, so that numbers don't follow the order of titles.
    spread = pages.repartition(default_partitions(pages.sparkSession), "title").sortWithinPartitions("title")
    pages = stored(spread.select(F.monotonically_increasing_id().alias("id"), "title", "links"), "numbered-pages")
    titles = pages.select("id", "title")
    links = pages.select(F.col("id").alias("a"), F.explode(F.array_distinct("links")).alias("target"))
    found = links.join(titles, F.col("target") == F.col("title")).select("a", F.col("id").alias("b"))
    return NumberedGraph(titles, stored(found.where("a != b"), "numbered-links"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Every ``(a, b)`` pair from either side."""
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
