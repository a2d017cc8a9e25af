"""The favourite-colour job: users counted per current colour, with retraction.

Votes are filtered *before* the user table is built, so an invalid or null vote
leaves the user's previous vote standing and never deletes a user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.scans import last_before_in_key_order, running_sum
from keyflow.operators.outputs import publish_once
from keyflow.operators.tables import latest_by_key, regroup_count
from keyflow.session import run_folder
from keyflow.sources.logs import (RECORD_SCHEMA, distinct_records, read_named_log,
                                  read_written_log, write_keyed_log)


VOTE_LOG = "color_votes"
# The allowed colours: exact, case-sensitive, untrimmed.
ALLOWED_COLORS = ["green", "red", "blue"]


def keep_valid(votes: DataFrame, allowed: list[str] = ALLOWED_COLORS) -> DataFrame:
    """Votes with a non-null user and an allowed colour, unchanged."""
    return votes.where(F.col("key").isNotNull() & F.col("value").isin(allowed))


def valid_vote_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vote records that pass the allow-list."""
    return keep_valid(distinct_records(read_named_log(spark, folder, VOTE_LOG)))


def color_counts(votes: DataFrame, allowed: list[str] = ALLOWED_COLORS) -> DataFrame:
    """(color, users) from raw votes: filter, then regroup users by their latest
    valid vote; colours emptied by moves stay with 0."""
    counted = regroup_count(keep_valid(votes, allowed), "key", "value", out="users")
    return counted.select(F.col("value").alias("color"), "users")


def favourite_color_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per current favourite colour, with emptied colours at 0, published
    as a table keyed by colour; returns the table as published."""
    counts = color_counts(read_named_log(spark, folder, VOTE_LOG))
    return publish_once("color-counts", counts=(counts, ["color"])).read("counts")


def valid_votes(spark: SparkSession, folder: str) -> DataFrame:
    """The input stage of the colour job: allowed votes, unchanged."""
    return valid_vote_records(spark, folder).select("key", "value", "partition", "offset", "timestamp")


def current_votes(votes: DataFrame) -> DataFrame:
    """Each user's last valid vote, in the user's own record order."""
    latest = latest_by_key(keep_valid(votes), "key", ["value", "partition", "offset"], out="v")
    return latest.select(F.col("key").alias("user"), F.col("v.value").alias("color"),
                         F.col("v.partition").alias("partition"), F.col("v.offset").alias("offset"))


USER_TABLE_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("color", T.StringType()),
    T.StructField("source_partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
])


def current_vote_per_user(spark: SparkSession, folder: str, buckets: int = 8) -> DataFrame:
    """The user table, staged as an intermediate keyed log and read back."""
    table = current_votes(read_named_log(spark, folder, VOTE_LOG))
    out = run_folder(spark, "user-colors")
    write_keyed_log(table.withColumnRenamed("partition", "source_partition"), out, buckets, key="user",
                    order=[F.col("user")])
    back = read_written_log(spark, out, USER_TABLE_SCHEMA)
    return back.select("user", "color", F.col("source_partition").alias("partition"), "offset")


def color_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every update of the per-colour counts. A vote of a user who already had a
    colour retracts 1 from the old colour (step 0) and adds 1 to the new one
    (step 1); a first vote only adds. Updates are applied in arrival order
    (timestamp, partition, offset, step). A user's own votes are ordered by offset, so a
    late vote can retract a colour before the update that added it, and a count can then
    pass below 0 for a while."""
    votes = valid_vote_records(spark, folder).select("key", "value", "topic", "partition",
                                                     "offset", "timestamp")
    with_prev = last_before_in_key_order(votes, ["key"], F.struct(F.col("value").alias("color")),
                                         "prev", inclusive=False)
    changes = F.when(
        F.col("prev").isNull(),
        F.array(F.struct(F.lit(1).alias("step"), F.col("value").alias("color"),
                         F.lit(1).cast("bigint").alias("delta"))),
    ).otherwise(F.array(
        F.struct(F.lit(0).alias("step"), F.col("prev.color").alias("color"),
                 F.lit(-1).cast("bigint").alias("delta")),
        F.struct(F.lit(1).alias("step"), F.col("value").alias("color"),
                 F.lit(1).cast("bigint").alias("delta"))))
    deltas = with_prev.select("partition", "offset", "timestamp", F.inline(changes))
    hist = running_sum(deltas, ["color"],
                       [F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("step")],
                       F.col("delta"), "users")
    return hist.select("partition", "offset", "step", "color", "users")


def distinct_voters_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per colour with at least one valid vote
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    votes = keep_valid(read_named_log(spark, folder, VOTE_LOG))
    return votes.groupBy(F.col("value").alias("color")).agg(
        F.approx_count_distinct("key", rsd).alias("voters"))


KEYED_VOTE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("partition", T.IntegerType()),
])


def keyed_log_write(spark: SparkSession, folder: str, buckets: int = 8) -> DataFrame:
    """Write valid votes to a keyed log of ``buckets`` partitions (all records of
    a user in one partition, in the user's order) and read it back."""
    votes = valid_vote_records(spark, folder).select(
        "key", "value", F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "timestamp")
    out = run_folder(spark, "keyed-votes")
    write_keyed_log(votes, out, buckets, key="key",
                    order=[F.col("key"), F.col("source_partition"), F.col("source_offset")])
    back = read_written_log(spark, out, KEYED_VOTE_SCHEMA)
    return back.select("key", "value", "source_partition", "source_offset", "partition")


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """The vote log read with its record schema, each record once."""
    return distinct_records(read_named_log(spark, folder, VOTE_LOG)).select(*RECORD_SCHEMA.names)


# --- reference SQL (DuckDB dialect) ---------------------------------------------

_VOTES_SQL = """
WITH v AS (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM color_votes
           WHERE key IS NOT NULL AND value IN ('green', 'red', 'blue')),
m AS (SELECT key, count(DISTINCT "partition") > 1 AS multi FROM v GROUP BY key),
o AS (SELECT v.*, m.multi,
             row_number() OVER (PARTITION BY v.key
                                ORDER BY CASE WHEN m.multi THEN v."timestamp" END DESC NULLS LAST,
                                         v."partition" DESC, v."offset" DESC) AS rn,
             lag(v.value) OVER (PARTITION BY v.key
                                ORDER BY CASE WHEN m.multi THEN v."timestamp" END NULLS FIRST,
                                         v."partition", v."offset") AS prev
      FROM v JOIN m USING (key))
"""

FAVOURITE_COLOR_COUNTS_SQL = _VOTES_SQL + """
SELECT c.value AS color, CAST(coalesce(n.users, 0) AS BIGINT) AS users
FROM (SELECT DISTINCT value FROM v) c
LEFT JOIN (SELECT value, count(*) AS users FROM o WHERE rn = 1 GROUP BY value) n USING (value)
"""

VALID_VOTES_SQL = _VOTES_SQL + """
SELECT key, value, "partition", "offset", "timestamp" FROM v
"""

CURRENT_VOTE_PER_USER_SQL = _VOTES_SQL + """
SELECT key AS "user", value AS color, "partition", "offset" FROM o WHERE rn = 1
"""

COLOR_COUNT_HISTORY_SQL = _VOTES_SQL + """,
d AS (SELECT "partition", "offset", "timestamp", 0 AS step, prev AS color, -1 AS delta
      FROM o WHERE prev IS NOT NULL
      UNION ALL
      SELECT "partition", "offset", "timestamp", 1 AS step, value AS color, 1 AS delta FROM o)
SELECT "partition", "offset", step, color,
       CAST(sum(delta) OVER (PARTITION BY color
                             ORDER BY "timestamp", "partition", "offset", step
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS users
FROM d
"""

LOG_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM color_votes
"""
