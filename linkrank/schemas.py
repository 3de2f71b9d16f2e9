"""Declared schemas for every table the jobs read or write.

Nothing is inferred: a title can look numeric (a year) or hold non-ASCII
letters, so every reader passes one of these.
"""

from pyspark.sql import types as T

# Raw dump, one row per line of an XML page dump.
DUMP_LINES = T.StructType(
    [
        T.StructField("dump_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)

# Rank state between rounds: one row per page (or per record before round 1).
STATE = T.StructType(
    [
        T.StructField("title", T.StringType(), False),
        T.StructField("rank", T.DoubleType(), False),
        T.StructField("links", T.ArrayType(T.StringType(), False), False),
    ]
)

# State written by a stopped run, tagged with the rounds it had finished.
SAVED_STATE = T.StructType(STATE.fields + [T.StructField("round", T.IntegerType(), False)])

NAMESPACES = T.StructType(
    [
        T.StructField("ns_id", T.LongType(), False),
        T.StructField("prefix", T.StringType(), False),
        T.StructField("is_content", T.BooleanType(), False),
    ]
)

RANKS = T.StructType(
    [
        T.StructField("title", T.StringType(), False),
        T.StructField("rank", T.DoubleType(), False),
    ]
)

POSITIONED_RANKS = T.StructType(
    [
        T.StructField("position", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("rank", T.DoubleType(), False),
    ]
)
