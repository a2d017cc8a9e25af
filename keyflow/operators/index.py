"""An idempotent document index.

The index is a table of (doc_id, source, indexed_at) that changes by whole upserts
(``keyflow.operators.outputs``). An upsert writes only documents that are new or whose source
changed. So:

* delivering the same batch twice changes nothing the second time: replays are harmless,
  which makes an at-least-once feed exactly-once in effect;
* a failed upsert leaves the index as it was, and readers see whole upserts only;
* a batch looks up existing documents by the ranges its own ids lie in. The index is kept in
  few sorted parts, and Parquet's statistics rule out most of their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators.outputs import BATCH, Publisher, published

DOCUMENTS = "documents"
MAX_RANGES = 500


def current_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, source, indexed_at) of every document."""
    return published(spark, path).read(DOCUMENTS)


def id_ranges(batch: DataFrame) -> Column | None:
    """Condition on doc_id that all ids of ``batch`` meet and few others; null for an
    empty batch.

    Ids end in a record's offset, so there is one range for each log partition and
    number of digits. Ids of so many families that the condition would grow long
    share one range."""
    span = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high")]
    family = [F.regexp_replace("doc_id", "[0-9]+$", "").alias("family"), F.length("doc_id").alias("size")]
    ranges = batch.groupBy(*family).agg(*span).limit(MAX_RANGES + 1).collect()
    if len(ranges) > MAX_RANGES:
        ranges = batch.agg(*span).collect()
    condition = None
    for r in ranges:
        within = F.col("doc_id").between(r["low"], r["high"])
        condition = within if condition is None else condition | within
    return condition


def create_index(existing: DataFrame, path: str, notes: dict | None = None) -> None:
    """Start an index at ``path`` from (doc_id, source, indexed_at) rows, as version 0.
    ``notes`` are committed with it."""
    rows = existing.select("doc_id", "source", "indexed_at").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    Publisher(existing.sparkSession, path).publish(0, tables={DOCUMENTS: (rows, ["doc_id"])}, notes=notes)


def next_version(spark: SparkSession, path: str) -> int:
    """The version number for the next upsert (one above the last)."""
    return published(spark, path).batch + 1


def upsert_documents(index: Publisher, docs: DataFrame, version: int, notes: dict | None = None) -> None:
    """Insert or replace documents (doc_id, source) as ``version`` of the index; a version
    that is there already is left alone. ``notes`` are committed with it.

    A new document gets the current time as ``indexed_at``; a replaced one keeps
    its first ``indexed_at``. Documents whose source is unchanged add nothing."""
    spark = docs.sparkSession
    batch = docs.select("doc_id", "source").dropDuplicates(["doc_id"]).persist()
    try:
        ranges = id_ranges(batch)
        current = current_documents(spark, index.folder).where(F.lit(False) if ranges is None else ranges).select(
            "doc_id", F.col("source").alias("_old"), F.col("indexed_at").alias("_at"))
        changes = (batch.join(current, "doc_id", "left")
                   .where(F.col("_old").isNull() | (F.col("_old") != F.col("source")))
                   .select("doc_id", "source", F.coalesce(F.col("_at"), F.current_timestamp()).alias("indexed_at")))
        index.publish(version, tables={DOCUMENTS: (changes, ["doc_id"])}, notes=notes)
    finally:
        batch.unpersist()


def upsert_batches(index: Publisher, docs: DataFrame, first: int, notes: list[dict]) -> None:
    """Many small upserts, written together and committed one after the other: the documents
    (doc_id, source) with ``_batch`` 0 become version ``first`` of the index, and so on, one version
    for each of the ``notes``. Gives what ``upsert_documents`` gives for each batch in turn."""
    spark = docs.sparkSession
    updates = docs.select("doc_id", "source", BATCH).dropDuplicates(["doc_id", BATCH]).persist()
    try:
        ranges = id_ranges(updates)
        current = current_documents(spark, index.folder).where(F.lit(False) if ranges is None else ranges).select(
            "doc_id", F.col("source").alias("_old"), F.col("indexed_at").alias("_at"))
        before = F.coalesce(F.lag("source").over(Window.partitionBy("doc_id").orderBy(BATCH)), "_old")
        changes = (updates.join(current, "doc_id", "left").withColumn("_before", before)
                   .where(F.col("_before").isNull() | (F.col("_before") != F.col("source")))
                   .select("doc_id", "source", F.coalesce("_at", F.current_timestamp()).alias("indexed_at"), (F.col(BATCH) + first).alias(BATCH)))
        rows = index.prepare(DOCUMENTS, changes, first, first + len(notes) - 1, table=True)
        for version, note in enumerate(notes, first):
            index.publish(version, tables={DOCUMENTS: (rows, ["doc_id"])}, notes=note)
    finally:
        updates.unpersist()
