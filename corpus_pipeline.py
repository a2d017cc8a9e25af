"""From raw documents to tokenized training text, in five stages.

Each stage takes the documents that the one before it kept, as read back from Parquet, and
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import exact_dedup, mixing, quality_rules, sentencepiece_codec, simhash
from keyflow.llm.rows import read_table, saved


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that fail a quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of documents that are equal but for white space."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of documents with nearly the same word sequences."""
    return simhash.without_near_duplicates(docs, shingle_words=4, bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources have their target weights."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into piece ids."""
    return sentencepiece_codec.encoded(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
