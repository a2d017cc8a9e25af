"""The ledger job: balances and last transaction time per creditor.

Payloads are parsed once, into narrow typed columns, before the record copies
are removed; the copies are then shuffled without their (possibly long) raw
JSON. Records that cannot be read as transactions are set aside as rejects with
their raw payload instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.numbers import (from_wire32, from_wire64, payload_time, to_wire32,
                                       to_wire64, utf8, utf8_bytes, wrap_int32)
from keyflow.functions.payloads import decode_transactions as decode_payloads
from keyflow.functions.payloads import transaction_json
from keyflow.operators.scans import running_sum
from keyflow.operators.tables import sum_by_key
from keyflow.operators.outputs import Publisher, published
from keyflow.operators.sinks import with_rejects_aside
from keyflow.session import run_folder
from keyflow.sources.logs import arrival_seq, distinct_records, read_named_log

LEDGER_LOG = "ledger_entries"


def decoded(ledger: DataFrame) -> DataFrame:
    """One row per distinct record: coordinates, timestamp, the typed fields
    (creditor, amount, iso_time), ``bad`` and ``raw`` (the payload, kept only
    for bad records)."""
    parsed = decode_payloads(ledger.select("topic", "partition", "offset", "timestamp", "value"))
    parsed = parsed.select("topic", "partition", "offset", "timestamp", "creditor", "amount",
                           "iso_time", "bad", F.when(F.col("bad"), F.col("value")).alias("raw"))
    return distinct_records(parsed)


def balances_of(tx: DataFrame) -> DataFrame:
    """(creditor, balance): 64-bit sum of amounts of good records."""
    return sum_by_key(tx.where(~F.col("bad")), "creditor", F.col("amount"), "balance")


def creditor_state(tx: DataFrame) -> DataFrame:
    """(creditor, balance, last_time) in one aggregation: the balance (null
    without amounts) and the isoTime of the last good record to arrive (null
    when that record has none)."""
    good = tx.where(~F.col("bad") & F.col("creditor").isNotNull())
    return (good.groupBy("creditor")
            .agg(F.sum("amount").alias("balance"),
                 F.max_by(F.struct(F.col("iso_time")), arrival_seq()).alias("_last"))
            .select("creditor", "balance", F.col("_last.iso_time").alias("last_time")))


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger log decoded, one row per distinct record."""
    return decoded(read_named_log(spark, folder, LEDGER_LOG))


# --- registered queries ---------------------------------------------------------

def creditor_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per creditor: the 64-bit sum of amounts over the whole ledger
    (the record key is ignored)."""
    return balances_of(with_rejects_aside(ledger(spark, folder), "creditor-balances"))


def creditor_last_time(spark: SparkSession, folder: str) -> DataFrame:
    """Payload time of each creditor's last transaction to arrive; a last
    transaction without time removes the creditor."""
    # a copy of a record never changes which one is last, so copies can stay
    parsed = decode_payloads(read_named_log(spark, folder, LEDGER_LOG).select("partition", "offset", "timestamp", "value"))
    last = (parsed.where(~F.col("bad") & F.col("creditor").isNotNull()).groupBy("creditor")
            .agg(F.max_by(F.struct("iso_time"), arrival_seq()).alias("last")))
    return last.select("creditor", F.col("last.iso_time").alias("last_time")).where("last_time IS NOT NULL")


def creditor_tables(state: DataFrame) -> dict[str, DataFrame]:
    """The two outputs of the ledger job, keyed by creditor: ``balances`` and ``last_times``,
    where a creditor whose last transaction has no time is deleted."""
    return {"balances": state.where(F.col("balance").isNotNull()).select("creditor", "balance"),
            "last_times": state.select("creditor", "last_time", F.col("last_time").isNull().alias("deleted"))}


def run_bank_balance_job(tx: DataFrame, out: str) -> None:
    """Write the job's outputs under ``out``: ``records`` (rejects apart), and both tables of
    the creditors' state in one commit."""
    state = creditor_state(with_rejects_aside(tx, f"{out}/records", new_folder=False))
    state.write.mode("overwrite").parquet(f"{out}/state")
    written = tx.sparkSession.read.parquet(f"{out}/state")
    Publisher(tx.sparkSession, out).publish(
        0, tables={name: (rows, ["creditor"]) for name, rows in creditor_tables(written).items()})


def bank_balance_outputs(spark: SparkSession, out: str) -> DataFrame:
    """(creditor, balance, last_time) from the job's two outputs, as of one commit."""
    seen = published(spark, out)
    return seen.read("balances").join(seen.read("last_times"), "creditor", "full")


def bank_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger job: one parse, balance and last-time tables keyed by
    creditor plus rejects; returns both tables joined per creditor."""
    out = run_folder(spark, "bank-balance")
    run_bank_balance_job(ledger(spark, folder), out)
    return bank_balance_outputs(spark, out)


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ledger record as typed columns, with a bad flag. Bad records are
    written with their raw payload."""
    return with_rejects_aside(ledger(spark, folder), "decoded-ledger").select("partition", "offset", "creditor", "amount",
                                        "iso_time", "bad")


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine of unreadable ledger records (raw payload kept) and
    returns it."""
    rejects = ledger(spark, folder).where(F.col("bad"))
    out = run_folder(spark, "ledger-rejects")
    rejects.select("partition", "offset", "timestamp", F.col("raw").alias("value")) \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def encode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Good transactions written back as JSON payloads without null fields."""
    good = ledger(spark, folder).where(~F.col("bad"))
    return good.select("partition", "offset",
                       transaction_json(F.col("creditor"), F.col("amount"), F.col("iso_time"))
                       .alias("value"))


def balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each creditor's balance after every record with an amount, in arrival
    order (timestamp, partition, offset)."""
    tx = ledger(spark, folder).where(~F.col("bad") & F.col("creditor").isNotNull()
                                     & F.col("amount").isNotNull())
    hist = running_sum(tx, ["creditor"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
                       F.col("amount"), "running_balance")
    return hist.select("partition", "offset", "creditor", "amount", "running_balance")


# The instant (UTC) at which balances_as_of_time reads the ledger.
AS_OF_INSTANT = "2026-03-16 00:00:00Z"


def balances_as_of_time(spark: SparkSession, folder: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Balances counting only records whose record time is before ``instant``
    (UTC); the time filter reaches the Parquet scan."""
    log = read_named_log(spark, folder, LEDGER_LOG).where(
        F.col("timestamp") < F.lit(instant).cast("timestamp"))
    return balances_of(decoded(log))


def balances_int32(spark: SparkSession, folder: str) -> DataFrame:
    """Balances with 32-bit wrap-around: each amount taken as its 32-bit value,
    the sum reduced into the signed 32-bit range."""
    tx = ledger(spark, folder).where(~F.col("bad") & F.col("creditor").isNotNull()
                                     & F.col("amount").isNotNull())
    sums = tx.groupBy("creditor").agg(
        F.sum(wrap_int32(F.col("amount")).cast("decimal(38,0)")).alias("s"))
    return sums.select("creditor", wrap_int32(F.col("s")).alias("balance"))


def daily_statements(tx: DataFrame) -> DataFrame:
    """Account statements: per creditor and UTC day with transactions the ``opening`` balance, the
    number of ``transactions``, what was ``credited`` and ``debited`` (zero or below), and the
    ``closing`` balance, all exact.

    Transactions are summed up by day first, so the balances run over a row for each day."""
    amount = F.col("amount").cast("decimal(38,0)")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))  # in any session time zone
    days = (tx.where(~F.col("bad") & F.col("creditor").isNotNull() & F.col("amount").isNotNull())
            .groupBy("creditor", day.alias("day"))
            .agg(F.count("*").alias("transactions"), F.sum(F.greatest(amount, F.lit(0))).alias("credited"),
                 F.sum(F.least(amount, F.lit(0))).alias("debited")))
    earlier = Window.partitionBy("creditor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credited") + F.col("debited")).over(earlier), F.lit(0)).cast("decimal(38,0)")
    rows = days.withColumn("opening", opening)
    return rows.select("creditor", "day", "opening", "transactions", *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("credited", "debited")],
                       (F.col("opening") + F.col("credited") + F.col("debited")).cast("decimal(38,0)").alias("closing"))


def creditor_daily_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Account statements of all creditors over the whole ledger."""
    return daily_statements(ledger(spark, folder))


def wire_balances(balances: DataFrame) -> DataFrame:
    """(key, value64, value32) wire form of (creditor, balance)."""
    return balances.select(utf8_bytes(F.col("creditor")).alias("key"),
                           to_wire64(F.col("balance")).alias("value64"),
                           to_wire32(wrap_int32(F.col("balance"))).alias("value32"))


def balance_wire_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Balances in wire form: UTF-8 keys, 8-byte and 4-byte big-endian values."""
    return wire_balances(creditor_balances(spark, folder))


def balance_wire_decoding(spark: SparkSession, folder: str) -> DataFrame:
    """Wire-form balances read back into creditor, 64-bit and 32-bit balance."""
    wire = balance_wire_encoding(spark, folder)
    return wire.select(utf8(F.col("key")).alias("creditor"),
                       from_wire64(F.col("value64")).alias("balance"),
                       from_wire32(F.col("value32")).alias("balance32"))


def payload_time_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's time formatted as transaction payloads write it."""
    log = read_named_log(spark, folder, LEDGER_LOG).select("topic", "partition", "offset", "timestamp")
    return distinct_records(log).select("partition", "offset",
                                        payload_time(F.col("timestamp")).alias("iso_time"))


def current_balances(spark: SparkSession, out: str) -> DataFrame:
    """Current balances that a running job has published under ``out``."""
    return published(spark, out).read("balances")


# --- reference SQL (DuckDB dialect) ---------------------------------------------
# The same rules stated with DuckDB's JSON functions: a field is good when
# missing, JSON null or of the right type; an amount is a JSON integer within
# 64 bits or a string of decimal digits with an optional sign.

_DECODED_SQL = r"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM ledger_entries),
p AS (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS rt FROM r),
f AS (SELECT *,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.creditor') END AS ct,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.amount') END AS amt_type,
        CASE WHEN rt = 'OBJECT' THEN json_type(value, '$.isoTime') END AS tt,
        CASE WHEN rt = 'OBJECT' THEN json_extract_string(value, '$.amount') END AS atext
      FROM p),
g AS (SELECT *,
        CASE WHEN amt_type IN ('BIGINT', 'UBIGINT') THEN try_cast(atext AS BIGINT)
             WHEN amt_type = 'VARCHAR' AND regexp_full_match(atext, '[+-]?[0-9]+')
                  THEN try_cast(atext AS BIGINT) END AS amt,
        coalesce(rt = 'OBJECT'
                 AND (ct IS NULL OR ct IN ('NULL', 'VARCHAR'))
                 AND (tt IS NULL OR tt IN ('NULL', 'VARCHAR'))
                 AND (amt_type IS NULL OR amt_type = 'NULL'
                      OR (amt_type IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                          AND CASE WHEN amt_type IN ('BIGINT', 'UBIGINT') THEN try_cast(atext AS BIGINT)
                                   WHEN regexp_full_match(atext, '[+-]?[0-9]+')
                                        THEN try_cast(atext AS BIGINT) END IS NOT NULL)), false) AS good
      FROM f),
d AS (SELECT "partition", "offset", "timestamp", value,
        CASE WHEN good AND ct = 'VARCHAR' THEN json_extract_string(value, '$.creditor') END AS creditor,
        CASE WHEN good THEN amt END AS amount,
        CASE WHEN good AND tt = 'VARCHAR' THEN json_extract_string(value, '$.isoTime') END AS iso_time,
        NOT good AS bad
      FROM g)
"""

DECODE_TRANSACTIONS_SQL = _DECODED_SQL + """
SELECT "partition", "offset", creditor, amount, iso_time, bad FROM d
"""

TRANSACTION_REJECTS_SQL = _DECODED_SQL + """
SELECT "partition", "offset", "timestamp", value FROM d WHERE bad
"""

CREDITOR_BALANCES_SQL = _DECODED_SQL + """
SELECT creditor, CAST(sum(amount) AS BIGINT) AS balance FROM d
WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL GROUP BY creditor
"""

CREDITOR_DAILY_STATEMENTS_SQL = _DECODED_SQL + """,
y AS (SELECT creditor, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions,
             sum(greatest(amount, 0)) AS credited, sum(least(amount, 0)) AS debited
      FROM d WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
o AS (SELECT *, sum(credited + debited) OVER (PARTITION BY creditor ORDER BY day) AS closing FROM y)
SELECT creditor, day, CAST(closing - credited - debited AS DECIMAL(38, 0)) AS opening, transactions,
       CAST(credited AS DECIMAL(38, 0)) AS credited, CAST(debited AS DECIMAL(38, 0)) AS debited,
       CAST(closing AS DECIMAL(38, 0)) AS closing
FROM o
"""

_LAST_TIME_SQL = """,
lt AS (SELECT creditor, iso_time,
              row_number() OVER (PARTITION BY creditor
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
       FROM d WHERE NOT bad AND creditor IS NOT NULL)
"""

CREDITOR_LAST_TIME_SQL = _DECODED_SQL + _LAST_TIME_SQL + """
SELECT creditor, iso_time AS last_time FROM lt WHERE rn = 1 AND iso_time IS NOT NULL
"""

BANK_BALANCE_JOB_SQL = _DECODED_SQL + _LAST_TIME_SQL + """,
b AS (SELECT creditor, CAST(sum(amount) AS BIGINT) AS balance FROM d
      WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL GROUP BY creditor),
t AS (SELECT creditor, iso_time AS last_time FROM lt WHERE rn = 1 AND iso_time IS NOT NULL)
SELECT coalesce(b.creditor, t.creditor) AS creditor, b.balance, t.last_time
FROM b FULL OUTER JOIN t ON b.creditor = t.creditor
"""

BALANCE_HISTORY_SQL = _DECODED_SQL + """
SELECT "partition", "offset", creditor, amount,
       CAST(sum(amount) OVER (PARTITION BY creditor ORDER BY "timestamp", "partition", "offset"
                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_balance
FROM d WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL
"""

BALANCES_AS_OF_TIME_SQL = _DECODED_SQL + """
SELECT creditor, CAST(sum(amount) AS BIGINT) AS balance FROM d
WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL
  AND "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY creditor
"""

BALANCES_INT32_SQL = _DECODED_SQL + """,
w AS (SELECT creditor, ((amount::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296
                       - 2147483648 AS a32
      FROM d WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL)
SELECT creditor,
       CAST(((sum(a32) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
         AS balance
FROM w GROUP BY creditor
"""

BALANCE_WIRE_DECODING_SQL = _DECODED_SQL + """,
s AS (SELECT creditor, sum(amount)::HUGEINT AS total,
             sum(((amount::HUGEINT + 2147483648) % 4294967296 + 4294967296) % 4294967296
                 - 2147483648) AS total32
      FROM d WHERE NOT bad AND creditor IS NOT NULL AND amount IS NOT NULL GROUP BY creditor)
SELECT creditor, CAST(total AS BIGINT) AS balance,
       CAST(((total32 + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
         AS balance32
FROM s
"""

PAYLOAD_TIME_FORMAT_SQL = r"""
SELECT "partition", "offset",
       regexp_replace(strftime(timezone('UTC', "timestamp") - INTERVAL 5 HOUR,
                               '%Y-%m-%dT%H:%M:%S.%f'), '\.?0+$', '') AS iso_time
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM ledger_entries)
"""
