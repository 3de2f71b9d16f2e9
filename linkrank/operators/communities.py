"""Topics: pages that link more among themselves than to the rest of the wiki.

Groups grow by moves that raise the modularity, a grouping's links inside groups
less what chance would put there. Half of the pages may move at a time, drawn anew
every two rounds, so that neighbours don't trade places for ever. When moves no longer
help, every group becomes one page and the same starts over on the smaller graph.

A page weighs its choices by sums over its links, added up on the way: neither
a hub nor a large group is ever gathered in one place. Only single numbers reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbered import NumberedGraph, both_ways
from linkrank.session import stored

#: A level ends when two rounds, in which every page had its turn, add less than this to the modularity.
LEAST_GAIN = 1e-3


def _moved(links: DataFrame, members: DataFrame, total: int, turn: int) -> DataFrame:
    """One round: members with their next ``home``, and in ``part`` what they added to the modularity before it."""
    near = links.join(members.select(F.col("id").alias("b"), F.col("home").alias("to")), "b").select("a", "to", "weight")
    # Staying is a choice as well, also without links to the own group.
    stay = members.select(F.col("id").alias("a"), F.col("home").alias("to"), F.lit(0).cast("long").alias("weight"))
    near = near.unionByName(stay).groupBy("a", "to").agg(F.sum("weight").alias("weight"))
    groups = members.groupBy(F.col("home").alias("to")).agg(F.sum("strength").alias("held"), (F.count(F.lit(1)) == 1).alias("single"))
    choices = near.join(members.select(F.col("id").alias("a"), "strength", "home"), "a").join(groups, "to")

    at_home = F.col("to") == F.col("home")
    others = F.col("held") - F.when(at_home, F.col("strength")).otherwise(0)
    value = F.col("weight") - F.col("strength").cast("double") * others / total
    # Of equal choices the home comes first, then the least group.
    choice = F.struct(value.alias("value"), at_home.alias("stays"), (-F.col("to")).alias("order"))
    best = choices.groupBy("a", "home", "strength").agg(
        F.max(choice).alias("any"),
        # Two pages that are each alone would only swap places, so the one with the greater number moves.
        F.max(F.when(~F.col("single") | (F.col("to") <= F.col("home")), choice)).alias("downwards"),
        F.max(F.col("single") & at_home).alias("alone"),
        F.sum(F.when(at_home, (F.col("weight") - F.col("strength").cast("double") * F.col("held") / total) / total)).alias("part"),
    )
    # Every two rounds, each page has one turn.
    may_move = (F.xxhash64("a", F.lit(turn // 2)) % 2 == 0) == F.lit(turn % 2 == 0)
    target = -F.when(F.col("alone"), F.col("downwards.order")).otherwise(F.col("any.order"))
    return best.select(F.col("a").alias("id"), "strength", F.when(may_move, target).otherwise(F.col("home")).alias("home"), "part")


def _settled(links: DataFrame, strengths: DataFrame, total: int) -> DataFrame:
    """``(id, strength, home)`` once moves on one level no longer pay."""
    members = strengths.withColumn("home", F.col("id"))
    scores: list[float] = []
    while True:
        following = stored(_moved(links, members, total, len(scores)), "group-members")
        scores.append(following.agg(F.sum("part")).first()[0])
        if len(scores) > 2 and scores[-1] - scores[-3] < LEAST_GAIN:
            return members
        members = following.drop("part")


def topic_communities(graph: NumberedGraph) -> DataFrame:
    """``(title, community)``: every page's topic, named by its smallest title.

    Pages are neighbours if either links to the other; pages without neighbours
    stay alone. The same pages and links give the same topics.
    """
    pairs = both_ways(graph.neighbours()).withColumn("weight", F.lit(1).cast("long"))
    links = stored(pairs, "weighted-links")
    strengths = stored(links.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("strength")), "strengths")
    total = strengths.agg(F.sum("strength")).first()[0]
    groups = graph.titles.select("title", F.col("id").alias("group"))
    while total:
        members = _settled(links, strengths, total)
        merged = stored(members.groupBy(F.col("home").alias("id")).agg(F.sum("strength").alias("strength")), "strengths")
        if merged.count() == strengths.count():
            break
        moved = members.select(F.col("id").alias("group"), "home")
        groups = stored(groups.join(moved, "group", "left").select("title", F.coalesce("home", "group").alias("group")), "topics")
        ends = links.join(members.select(F.col("id").alias("a"), F.col("home").alias("from")), "a").join(
            members.select(F.col("id").alias("b"), F.col("home").alias("to")), "b"
        )
        ends = ends.where("from != to").groupBy(F.col("from").alias("a"), F.col("to").alias("b"))
        links, strengths = stored(ends.agg(F.sum("weight").alias("weight")), "weighted-links"), merged
    names = groups.groupBy("group").agg(F.min("title").alias("community"))
    return groups.join(names, "group").select("title", "community")
