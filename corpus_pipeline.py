"""From raw documents to encoded training text.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before it kept. Stages are written as Parquet and read again, so a
lost executor never costs more than the stage at hand. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import encode_documents, tokenizer_file
from linkrank.llm.exact_dedup import without_copies
from linkrank.llm.mixing import mixed_documents
from linkrank.llm.near_dedup import without_near_copies
from linkrank.llm.quality import learn_quality, score_quality
from linkrank.llm.tables import read_table
from linkrank.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rejected = score_quality(docs, learn_quality(spark, docs, tables_dir)).where("score < 0.5").select("doc_id")
    return docs.where(F.col("doc_id").isNotNull()).join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its shingles."""
    return without_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source to its share of the mix; documents come once per epoch."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text they decode to."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
