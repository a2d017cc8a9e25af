"""Statistics over the demo message log and the transfer log, and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.payloads import decode_transfers as decode_payloads
from keyflow.operators.outputs import Publisher, published
from keyflow.operators.sinks import with_rejects_aside
from keyflow.operators.tables import last_record
from keyflow.session import lasting_folder, run_folder
from keyflow.sources.logs import (RECORD_SCHEMA, arrival_seq, distinct_records, read_named_log,
                                  read_written_log, replay, table_path, unread_records, write_log)

MESSAGE_LOG = "demo_messages"
TRANSFER_LOG = "transfers"
TRANSFER_FIELDS = ["from_account", "to_account", "amount", "partition", "offset"]


def delivered_messages(log: DataFrame) -> DataFrame:
    """Coordinates of distinct records with a payload: a null value is never
    delivered."""
    return distinct_records(log.where(F.col("value").isNotNull()).select("topic", "partition", "offset"))


def count_messages(log: DataFrame) -> DataFrame:
    """One row: message_count (0 for an empty log)."""
    return delivered_messages(log).agg(F.count(F.lit(1)).alias("message_count"))


def message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered on the message log (records with a payload)."""
    return count_messages(read_named_log(spark, folder, MESSAGE_LOG))


def _same_log(log: DataFrame, last_read: list[list]) -> bool:
    """Whether a log still has the records that were read last (topic, partition, offset and time in
    microseconds)."""
    wanted = F.lit(False)
    for topic, partition, offset, time in last_read:
        wanted |= ((F.col("partition") == partition) & (F.col("offset") == offset) & (F.col("topic") == topic)
                   & (F.unix_micros("timestamp") == time))
    return distinct_records(log.where(wanted)).count() == len(last_read)


def count_new_messages(log: DataFrame, folder: str) -> DataFrame:
    """One run of the counting job: adds the messages that have landed since the last run to the
    count kept in ``folder``, and returns the count (``message_count``).

    The count and how far the log was read are committed together, so a failed run changes neither.
    A copy of a record that was read before isn't read again. A log without the records that
    were read last is another one, and is counted from its start."""
    spark, before = log.sparkSession, published(log.sparkSession, folder)
    notes = before.notes if before and _same_log(log, before.notes["last_read"]) else {"last_read": [], "count": 0}
    start = [[topic, partition, offset + 1] for topic, partition, offset, _ in notes["last_read"]]
    new = unread_records(log.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("time"),
                                    F.col("value").isNotNull().alias("delivered")), start)
    read = (distinct_records(new).groupBy("topic", "partition")
            .agg(F.max(F.struct("offset", "time")).alias("last"), F.count_if("delivered").alias("n")).collect())
    if read or not before or notes is not before.notes:
        reached = {(t, p): [o, time] for t, p, o, time in notes["last_read"]} | {(r.topic, r.partition): list(r.last) for r in read}
        count = notes["count"] + sum(r.n for r in read)
        Publisher(spark, folder).publish(
            before.batch + 1 if before else 0,
            tables={"statistic": (spark.range(1).select(F.lit(count).cast("bigint").alias("message_count")), [])},
            notes={"count": count, "last_read": [[*at, *last] for at, last in reached.items()]})
    return published(spark, folder).read("statistic")


def resumed_message_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered on the message log, counted in repeated runs that each read only what has
    landed since the last one."""
    return count_new_messages(read_named_log(spark, folder, MESSAGE_LOG),
                              lasting_folder(spark, "message-count", table_path(folder, MESSAGE_LOG)))


def typed_transfers(log: DataFrame) -> DataFrame:
    """Non-null transfer records, copies included, with typed fields, ``bad``, and the
    raw ``value`` of bad records."""
    records = log.where(F.col("value").isNotNull()).select("topic", "partition", "offset",
                                                            "timestamp", "value")
    return decode_payloads(records).withColumn("value", F.when(F.col("bad"), F.col("value")))


def decoded_transfers(log: DataFrame) -> DataFrame:
    """``typed_transfers`` without copies. Payloads are decoded before copies are
    removed, so only narrow columns are shuffled."""
    return distinct_records(typed_transfers(log))


def last_good_transfer(transfers: DataFrame) -> DataFrame:
    """One row: the last good transfer to arrive, or nulls."""
    good = transfers.where(~F.col("bad"))
    return last_record(good, TRANSFER_FIELDS, arrival_seq())


def last_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """The last good transfer to arrive, as a typed record (nulls if none). Bad records
    are written with their raw payload."""
    # a copy of a record never changes which one is last, so copies can stay
    transfers = typed_transfers(read_named_log(spark, folder, TRANSFER_LOG))
    return last_good_transfer(with_rejects_aside(transfers, "last-transfer"))


def account_totals(transfers: DataFrame) -> DataFrame:
    """Per account on either side of a good transfer with an amount: how many it sent and
    received, the exact sums, and ``net`` = received - sent.

    A sum that does not fit is null. A missing account has no row."""
    nothing = F.lit(0).cast("decimal(38,18)")
    sides = transfers.where(~F.col("bad") & F.col("amount").isNotNull()).select("amount", F.inline(F.array(
        F.struct(F.col("from_account").alias("account"), F.lit(True).alias("sends")),
        F.struct(F.col("to_account").alias("account"), F.lit(False).alias("sends")))))
    sends, amount = F.col("sends"), F.col("amount")
    totals = sides.where("account IS NOT NULL").groupBy("account").agg(
        F.count_if(sends).alias("transfers_sent"), F.count_if(~sends).alias("transfers_received"),
        F.try_sum(F.when(sends, amount).otherwise(nothing)).alias("sent"),
        F.try_sum(F.when(sends, nothing).otherwise(amount)).alias("received"),
        F.try_sum(F.when(sends, -amount).otherwise(amount)).alias("net"))
    exact = [F.col(c).cast("decimal(38,18)").alias(c) for c in ("sent", "received")]
    both = F.col("sent").isNotNull() & F.col("received").isNotNull()
    return totals.select("account", "transfers_sent", "transfers_received", *exact,
                         F.when(both, F.col("net")).cast("decimal(38,18)").alias("net"))


def account_transfer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What each account sent and received over the whole transfer log. Bad records are
    written with their raw payload."""
    transfers = decoded_transfers(read_named_log(spark, folder, TRANSFER_LOG))
    return account_totals(with_rejects_aside(transfers, "account-totals"))


def decode_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transfer record with a payload as typed columns, with a
    bad flag; amounts are exact decimals."""
    t = decoded_transfers(read_named_log(spark, folder, TRANSFER_LOG))
    return t.select("partition", "offset", "from_account", "to_account", "amount", "bad")


def transfer_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of transfer records that cannot be read as transfers (not a
    JSON object, wrong field types, amounts that do not fit), with their raw
    payload; records with no payload are skipped, not rejected."""
    t = decoded_transfers(read_named_log(spark, folder, TRANSFER_LOG))
    return t.where(F.col("bad")).select("partition", "offset", "timestamp", "value")


# The replay position: partition, first offset (inclusive), number of records.
REPLAY_PARTITION, REPLAY_START, REPLAY_COUNT = 0, 15, 10


def bounded_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Read one partition from an offset, with no consumer group, and return
    the first records in offset order."""
    log = read_named_log(spark, folder, MESSAGE_LOG)
    return replay(log, REPLAY_PARTITION, REPLAY_START, REPLAY_COUNT).select(
        "key", "value", "partition", "offset", "timestamp")


def log_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the message log's records to a new log in two appends (split by
    arrival time at the median) and read the log back."""
    records = distinct_records(read_named_log(spark, folder, MESSAGE_LOG))
    out = run_folder(spark, "round-trip")
    mid = records.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    first = F.unix_micros("timestamp") <= F.lit(mid) if mid is not None else F.lit(True)
    write_log(records.where(first), out)
    write_log(records.where(~first), out)
    back = read_written_log(spark, out, RECORD_SCHEMA)
    return back.select("key", "value", "partition", "offset", "timestamp")


# --- reference SQL (DuckDB dialect) ---------------------------------------------

MESSAGE_COUNT_SQL = """
SELECT count(*) AS message_count
FROM (SELECT DISTINCT topic, "partition", "offset" FROM demo_messages WHERE value IS NOT NULL)
"""

# DuckDB reads JSON numbers as doubles, so the exact amount is taken from the
# number's text in the payload.
_TRANSFERS_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM transfers
           WHERE value IS NOT NULL),
j AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS rt FROM r),
f AS (SELECT *,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.from') END AS st,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.to') END AS tt,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.amount') END AS amt_type
      FROM j),
a AS (SELECT *,
        CASE WHEN amt_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN try_cast(regexp_extract(value, '"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
                             AS DECIMAL(38, 18))
             WHEN amt_type = 'VARCHAR'
               THEN try_cast(json_extract_string(value, '$.amount') AS DECIMAL(38, 18)) END AS amt
      FROM f),
d AS (SELECT *, NOT coalesce(rt = 'OBJECT' AND (st IS NULL OR st IN ('NULL', 'VARCHAR'))
                             AND (tt IS NULL OR tt IN ('NULL', 'VARCHAR'))
                             AND (amt_type IS NULL OR amt_type = 'NULL' OR amt IS NOT NULL), false) AS bad
      FROM a),
t AS (SELECT "partition", "offset", "timestamp", bad,
        CASE WHEN NOT bad AND st = 'VARCHAR' THEN json_extract_string(value, '$.from') END AS from_account,
        CASE WHEN NOT bad AND tt = 'VARCHAR' THEN json_extract_string(value, '$.to') END AS to_account,
        CASE WHEN NOT bad THEN amt END AS amount
      FROM d)
"""

DECODE_TRANSFERS_SQL = _TRANSFERS_SQL + """
SELECT "partition", "offset", from_account, to_account, amount, bad FROM t
"""

ACCOUNT_TRANSFER_TOTALS_SQL = _TRANSFERS_SQL + """,
s AS (SELECT from_account AS account, 1 AS sent, 0 AS received, amount AS out_amount, 0 AS in_amount
      FROM t WHERE amount IS NOT NULL
      UNION ALL SELECT to_account, 0, 1, 0, amount FROM t WHERE amount IS NOT NULL)
SELECT account, CAST(sum(sent) AS BIGINT) AS transfers_sent, CAST(sum(received) AS BIGINT) AS transfers_received,
       sum(out_amount) AS sent, sum(in_amount) AS received, sum(in_amount) - sum(out_amount) AS net
FROM s WHERE account IS NOT NULL GROUP BY account
"""

LAST_TRANSFER_SQL = _TRANSFERS_SQL + """
SELECT l.from_account, l.to_account, l.amount, l."partition", l."offset"
FROM (SELECT 1 AS one) o
LEFT JOIN (SELECT * FROM t WHERE NOT bad
           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1) l ON true
"""

TRANSFER_REJECTS_SQL = _TRANSFERS_SQL + """
SELECT d."partition", d."offset", d."timestamp", d.value FROM d WHERE bad
"""

BOUNDED_REPLAY_SQL = """
SELECT key, value, "partition", "offset", "timestamp"
FROM (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM demo_messages
      WHERE "partition" = 0 AND "offset" >= 15)
ORDER BY "offset" LIMIT 10
"""

LOG_ROUND_TRIP_SQL = """
SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM demo_messages
"""
