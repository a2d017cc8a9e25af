"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Whether a document is kept for testing: a fixed fifth, by the CRC-32 of its id. A
    document without an id can't be labelled and isn't held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` (UTF-8 bytes) and ``label`` of labelled documents that are not held out, at most
    ``per_class`` of each class, picked by a hash of the id.

    Rows without a label are skipped. The picked ids are few by construction, so they are
    sent to the texts instead of moving those."""
    usable = labels.select("doc_id", F.col(label).alias("label")).where(~held_out() & F.col("label").isin(0, 1))
    picked = [usable.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "label", "doc_id"))
