"""Exact de-duplication with keyed state that never expires.

Each document is reduced to a narrow record: the SHA-256 digest of its normalised text,
its id and its place. A streaming aggregation folds these records into keyed state on
disk: per digest the best document seen so far, its place and how many there were. Later
deliveries are folded into the same state, and a document that an earlier delivery had is a
copy. Digests that were hit more than once are checked on the full bytes, which are read
again at their places, so two different texts are never taken for copies.

Texts are equal when they are identical after removing all ASCII white space. The copy
with the most code points stays, then the one with the smallest id (null last), then one
picked by a hash of the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.rows import PLACE, locatable, located, read_table, saved, with_documents
from keyflow.session import STATE_STORE_CONF, path_exists, run_folder

# Every state partition reserves some megabytes of disk unless told not to.
STATE_CONF = {**STATE_STORE_CONF, "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def digest_records(docs: DataFrame, digest=text_digest, delivery: int = 0) -> DataFrame:
    docs = locatable(docs)
    return located(docs, doc_id="doc_id", text="text").select(
        F.lit(-delivery).cast("bigint").alias("age"), "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        digest(normalised(F.col("text"))).alias("digest"), F.xxhash64("text").alias("tie"), *PLACE)


def _group() -> list[Column]:
    # inverted bits turn the order around, also for the least number
    best = F.struct("age", "n_chars", F.bitwise_not("doc_id").alias("inverted_id"), "tie", *PLACE, "doc_id")
    return [F.max(best).alias("best"), F.count("*").alias("group_size")]


def fold_into_state(spark: SparkSession, records: str, state: str) -> DataFrame:
    """Folds the records landed in subfolders of ``records`` since the last call into the state
    kept in folder ``state``; returns the state: ``digest``, ``best`` and ``group_size``."""
    session = spark.newSession()  # its settings end with it
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in STATE_CONF.items():
        session.conf.set(key, value)
    schema = spark.read.parquet(f"{records}/*").schema
    stream = session.readStream.schema(schema).option("maxFileAge", "36500d").parquet(f"{records}/*")
    (stream.groupBy("digest").agg(*_group()).writeStream.outputMode("update").format("noop")
     .option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination())
    return spark.read.format("statestore").load(state).select("key.digest", "value.*").toDF("digest", "best", "group_size")


def _land(docs: DataFrame, digest, folder: str, delivery: int) -> str:
    """Writes the records of a delivery, and which files they lead to, unless they are there."""
    path = f"{folder}/records/{delivery:09d}"
    if not path_exists(docs.sparkSession, f"{path}/_SUCCESS"):
        files = located(docs, path=docs.metadataColumn("_metadata")["file_path"]).select("file", "path").distinct()
        files.write.mode("append").parquet(f"{folder}/files/{delivery:09d}")
        digest_records(docs, digest, delivery).write.mode("append").parquet(path)
    return path


def earlier_texts(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame | None:
    """``rows`` of earlier deliveries with their ``text``, read from the files that their places
    lead to; None without rows."""
    files = spark.read.parquet(f"{folder}/files/*").join(rows.select("file"), "file", "left_semi")
    # paths are kept as addresses, in which a plus sign stands for itself
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    paths = [r["path"] for r in files.select(path.alias("path")).distinct().collect()]
    return located(spark.read.parquet(*paths), text="text").join(rows.hint("merge"), PLACE) if paths else None


def copy_groups(docs: DataFrame, digest=text_digest, store: str | None = None, delivery: int = 0) -> DataFrame:
    """The group of copies of every document: ``doc_id``, ``digest``, ``best`` (the row that
    stays), ``group_size`` and the row's place.

    A null text counts as empty. Repeated rows are copies of each other, and only one of
    them is ``best``. An empty table gives an empty result.

    ``store`` is a folder that keeps the state between deliveries. Each has a number, higher than
    those before, and must be a Parquet table that stays where it is. A document of the first
    delivery that has it is ``best``. A delivery that failed is run again with its number."""
    spark, docs = docs.sparkSession, locatable(docs)
    folder = store or run_folder(spark, "exact-dedup")
    records = spark.read.parquet(_land(docs, digest, folder, delivery))
    if records.isEmpty():
        return records.select("doc_id", "digest", F.struct("doc_id", *PLACE).alias("best"), F.lit(0).alias("group_size"), *PLACE)
    state = fold_into_state(spark, f"{folder}/records", f"{folder}/state")

    hits = records.join(state.where("group_size > 1").select("digest"), "digest", "left_semi")
    texts = located(docs, text="text").join(hits.hint("merge"), PLACE)
    before = None
    if delivery:
        known = spark.read.parquet(f"{folder}/records/*").where(F.col("age") > -delivery)
        before = earlier_texts(spark, folder, known.join(hits.select("digest"), "digest", "left_semi"))
    texts = (texts if before is None else texts.unionByName(before)).withColumn("text", normalised(F.col("text")))
    clashing = saved(texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                     .where("a != b").select("digest"), "clashing-digests")

    columns = ["doc_id", "digest", "best", "group_size", *PLACE]
    groups = records.join(state, "digest").select(columns)
    if clashing.isEmpty():
        return groups
    # different texts with one digest: these few are grouped by the text itself
    clashed = texts.join(clashing, "digest", "left_semi")
    by_text = clashed.groupBy("digest", "text").agg(*_group())
    return groups.join(clashing, "digest", "left_anti").select(columns).unionByName(
        clashed.where(F.col("age") == -delivery).join(by_text, ["digest", "text"]).select(columns))


def _stays() -> Column:
    return (F.col("best.file") == F.col("file")) & (F.col("best.row") == F.col("row"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays in its place."""
    groups = copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", _stays().alias("kept"),
                         F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of copies, with all its columns; none if an earlier delivery had
    it. ``options`` are those of ``copy_groups``."""
    docs = locatable(docs)
    kept = copy_groups(docs, **options).where(_stays()).select(*PLACE)
    return with_documents(docs).join(kept.hint("merge"), PLACE, "left_semi").select("doc.*")


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(length(text), 0) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER same = 1 AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body ORDER BY n_chars DESC, doc_id)
"""
