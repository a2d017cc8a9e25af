"""Consumer positions over the offset commit log: resume points, lag, tails,
and where records landed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.scans import last_before
from keyflow.session import checkpoint_root, path_exists
from keyflow.sources.logs import delivery_report as report_of
from keyflow.sources.logs import distinct_records, read_named_log, table_path

COMMIT_TABLE = "offset_commits"
END_TABLE = "log_end_offsets"
ALL_LOGS = ["ledger_entries", "color_votes", "profile_updates", "purchase_events",
            "text_lines", "social_posts", "transfers", "demo_messages"]
LAG_LOGS = ["demo_messages", "ledger_entries", "color_votes", "social_posts"]


def positions_of(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition): greatest commit_time,
    then greater offset. Rewinds count; a null offset deletes the position."""
    latest = (commits.groupBy("group_id", "topic", "partition")
              .agg(F.max_by(F.col("committed_offset"),
                            F.struct("commit_time", "committed_offset")).alias("committed_offset")))
    return latest.where(F.col("committed_offset").isNotNull())


def consumer_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each consumer group resumes in each partition."""
    return positions_of(spark.read.parquet(table_path(folder, COMMIT_TABLE)))


def log_coordinates(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(topic, partition, offset) of every distinct record of the named logs."""
    cols = ["topic", "partition", "offset"]
    union = read_named_log(spark, folder, names[0]).select(*cols)
    for n in names[1:]:
        union = union.unionByName(read_named_log(spark, folder, n).select(*cols))
    return distinct_records(union)


def lag_of(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Per position: the partition's end offset and the number of records at or
    after the committed offset.

    The committed offsets cut each partition into stretches. Records are counted per
    stretch, which reduces them before they are shuffled, and a position adds up the
    stretches that lie after it."""
    cuts = positions.groupBy("topic", "partition").agg(F.collect_set("committed_offset").alias("_cuts"))
    stretch = F.size(F.filter("_cuts", lambda cut: cut <= F.col("offset")))
    counts = (records.join(cuts, ["topic", "partition"]).groupBy("topic", "partition", stretch.alias("_stretch"))
              .agg(F.count("*").alias("_n"), (F.max("offset") + 1).alias("_end")))
    unread = F.when(F.col("_end") > F.col("committed_offset"), F.col("_n")).otherwise(0)
    return (positions.join(counts, ["topic", "partition"])
            .groupBy("group_id", "topic", "partition", "committed_offset")
            .agg(F.max("_end").alias("end_offset"), F.sum(unread).alias("lag")))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records each consumer group still has to read per partition of the
    message, ledger, vote and post logs."""
    return lag_of(consumer_positions(spark, folder), log_coordinates(spark, folder, LAG_LOGS))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when records landed, over all logs."""
    return report_of([read_named_log(spark, folder, n) for n in ALL_LOGS])


# The consumer group and log whose unread tail log_tail_after_commit returns.
TAIL_GROUP, TAIL_TOPIC, TAIL_LOG = "ledger-balance-app", "ledger-entries", "ledger_entries"


def start_positions(positions: DataFrame, log: DataFrame, saved_path: str) -> DataFrame:
    """Where a consumer starts in each partition (``partition``, ``start_offset``): its
    committed position, or where the partition ended when the consumer first started.

    The first start saves those ends under ``saved_path``; later ones reuse them."""
    spark = log.sparkSession
    if not path_exists(spark, f"{saved_path}/_SUCCESS"):
        (log.groupBy("partition").agg((F.max("offset") + 1).alias("first_end"))
         .write.mode("append").parquet(saved_path))
    ends = spark.read.schema("partition int, first_end long").parquet(saved_path)
    return (ends.join(positions.select("partition", "committed_offset"), "partition", "full")
            .select("partition", F.coalesce("committed_offset", "first_end").alias("start_offset")))


def tail_after(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset; all records of a partition
    that has none, because it was created after the consumer first started."""
    return log.join(starts, "partition", "left").where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))


def log_tail_after_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Records the ledger consumer group has not read yet. Where it started is saved
    per log, and reused by the next run over the same log."""
    positions = consumer_positions(spark, folder).where(
        (F.col("group_id") == TAIL_GROUP) & (F.col("topic") == TAIL_TOPIC))
    log = distinct_records(read_named_log(spark, folder, TAIL_LOG).select(
        "topic", "partition", "offset", "timestamp", "value"))
    source = hashlib.sha256(table_path(folder, TAIL_LOG).encode()).hexdigest()[:16]
    starts = start_positions(positions, log, f"{checkpoint_root(spark)}/keyflow/starts/{TAIL_GROUP}-{source}")
    return tail_after(log, starts).select("partition", "offset", "timestamp", "value")


COMMIT = ["group_id", "topic", "partition", "commit_time", "committed_offset"]


def lag_at_commits(commits: DataFrame, ends: DataFrame) -> DataFrame:
    """How many offsets each commit was behind the end of its partition, by the latest
    sample of that end taken until then (null before the first one). A commit of a null
    offset deletes a position and has no lag."""
    made = commits.select(COMMIT).where("committed_offset IS NOT NULL").distinct()
    both = made.withColumn("at", F.col("commit_time")).withColumn("side", F.lit(1)).unionByName(
        ends.select("topic", "partition", F.col("sampled_at").alias("at"), F.lit(0).alias("side"),
                    F.struct("end_offset").alias("sample")), allowMissingColumns=True)
    seen = last_before(both, ["topic", "partition"], [F.col("at"), F.col("side"), F.col("sample.end_offset")],
                       F.col("sample"), "latest").where("side = 1")
    end = F.col("latest.end_offset")
    return seen.select(*COMMIT, end.alias("end_offset"),
                       F.when(end.isNotNull(), F.greatest(end - F.col("committed_offset"), F.lit(0))).alias("lag"))


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group was behind at every commit it made."""
    return lag_at_commits(spark.read.parquet(table_path(folder, COMMIT_TABLE)),
                          spark.read.parquet(table_path(folder, END_TABLE)))


# --- reference SQL (DuckDB dialect) ---------------------------------------------

_POSITIONS_SQL = """
WITH c AS (SELECT group_id, topic, "partition", committed_offset,
                  row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC NULLS LAST) AS rn
           FROM offset_commits),
pos AS (SELECT group_id, topic, "partition", committed_offset FROM c
        WHERE rn = 1 AND committed_offset IS NOT NULL)
"""

CONSUMER_POSITIONS_SQL = _POSITIONS_SQL + """
SELECT * FROM pos
"""

CONSUMER_LAG_SQL = _POSITIONS_SQL + """,
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM (
           SELECT topic, "partition", "offset" FROM demo_messages
           UNION ALL SELECT topic, "partition", "offset" FROM ledger_entries
           UNION ALL SELECT topic, "partition", "offset" FROM color_votes
           UNION ALL SELECT topic, "partition", "offset" FROM social_posts)),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY topic, "partition")
SELECT pos.group_id, pos.topic, pos."partition", pos.committed_offset, ends.end_offset,
       (SELECT count(*) FROM recs WHERE recs.topic = pos.topic AND recs."partition" = pos."partition"
                                    AND recs."offset" >= pos.committed_offset) AS lag
FROM pos JOIN ends ON ends.topic = pos.topic AND ends."partition" = pos."partition"
"""

DELIVERY_REPORT_SQL = """
WITH u AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM ledger_entries
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM color_votes
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM profile_updates
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM purchase_events
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM text_lines
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM social_posts
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM transfers
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM demo_messages))
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM u GROUP BY topic, "partition"
"""

LOG_TAIL_AFTER_COMMIT_SQL = _POSITIONS_SQL + """
SELECT l."partition", l."offset", l."timestamp", l.value
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM ledger_entries) l
JOIN pos ON pos.group_id = 'ledger-balance-app' AND pos.topic = 'ledger-entries'
        AND pos."partition" = l."partition"
WHERE l."offset" >= pos.committed_offset
"""

CONSUMER_LAG_HISTORY_SQL = """
SELECT c.*, e.end_offset, greatest(e.end_offset - c.committed_offset, 0 * e.end_offset) AS lag
FROM (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset
      FROM offset_commits WHERE committed_offset IS NOT NULL) c
ASOF LEFT JOIN (SELECT DISTINCT topic, "partition", sampled_at, end_offset FROM log_end_offsets) e
  ON e.topic = c.topic AND e."partition" = c."partition" AND e.sampled_at <= c.commit_time
"""
