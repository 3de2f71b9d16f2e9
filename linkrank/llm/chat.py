r"""Chat conversations as training text, with the characters that carry loss.

A conversation's turns are sorted, adjacent turns of one role share a block,
and everything is put together by Spark expressions alone::

    <|im_start|>user
    first text<|im_next|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Control strings inside a text cannot act as marks: a backslash is put between
``<`` and ``|``, one more where backslashes stand there already, and taken
out again on reading, so any text survives. A line break in a role becomes
``<|nl|>``.

Null texts and roles are empty. Turns sort by number, null first, then role
and text, so repeated rows are kept in a fixed order; rows without a
conversation id are left out. One conversation becomes one string and must
fit one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_spans)`` from ``(conv_id, turn, role, text)`` rows.

    ``loss_spans`` lists ``(start, length)`` of every assistant text within
    ``formatted``, in characters from 0: the text itself without its marks.
    """
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id"),
        F.struct(
            F.col("turn"),
            F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", BREAK).alias("role"),
            escaped(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("turn"),
    )
    sorted_turns = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def lead(turn: Column, place: Column) -> Column:
        """What stands before a turn's text: a mark within the block, or a new block's head."""
        head = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        earlier = F.col("turns")[place - 1]["role"]
        return F.when(place == 0, head).when(earlier == turn["role"], F.lit(NEXT)).otherwise(
            F.concat(F.lit(END + "\n"), head)
        )

    pieces = sorted_turns.select(
        "conv_id",
        F.transform(
            "turns", lambda t, i: F.struct(lead(t, i).alias("lead"), t["text"].alias("text"), t["role"].alias("role"))
        ).alias("pieces"),
    )
    no_spans = F.array().cast("array<struct<start:int,length:int>>")
    walk = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), no_spans.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["lead"]) + F.length(p["text"])).alias("at"),
            F.when(
                p["role"] == "assistant",
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(p["lead"])).alias("start"), F.length(p["text"]).alias("length")
                        )
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )
    parts = F.transform("pieces", lambda p: F.concat(p["lead"], p["text"]))
    return pieces.select(
        "conv_id",
        F.concat(F.array_join(parts, ""), F.lit(END + "\n")).alias("formatted"),
        walk["spans"].alias("loss_spans"),
    )


def parse_chats(formatted: DataFrame) -> DataFrame:
    """Read turns back: adds ``turns``, an array of ``(role, text)``, to formatted conversations."""
    blocks = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)

    def turns_of(block: Column) -> Column:
        role = unescaped(F.replace(F.substring_index(block, "\n", 1), F.lit(BREAK), F.lit("\n")))
        body = F.substring(block, F.length(F.substring_index(block, "\n", 1)) + 2, F.length(block))
        texts = F.split(F.regexp_replace(body, r"<\|im_end\|>\n$", ""), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns_of)))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text and its loss spans."""
    read = parse_chats(formatted)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(
        F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
