"""An index from words to the best pages that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import markup as M
from linkrank.operators.extract import drop_untitled


def page_words(lines: DataFrame) -> DataFrame:
    """``(title, words)`` per titled line: the distinct lower-case words of its title and texts.

    Titles may repeat. Narrow: no shuffle.
    """
    titled = drop_untitled(lines.select("line", M.title_of("line").alias("title")))
    texts = F.transform(M.bodies_of("line"), M.after_start_tag)
    words = F.flatten(F.transform(F.concat(F.array("title"), texts), M.words_of))
    return titled.select("title", F.array_distinct(words).alias("words"))


def pages_by_word(words: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """``(word, position, title, rank)``: the ``k`` highest ranked pages with each word, ties by title.

    Ranks are joined while each line's words are still one array, so the long
    list of single words moves only once: to its word, after each task has cut
    its own part to ``k`` pages a word. A word on every page sends no more
    than that from a task.
    """
    held = words.join(ranks, "title").select(F.explode("words").alias("word"), "title", "rank")
    best = Window.partitionBy("word").orderBy(F.desc("rank"), "title")
    return (
        # Lines that share a title already lie together here.
        held.distinct()
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("word", "position", "title", "rank")
    )
