"""Purchase enrichment: each purchase tagged with the buyer's city from the
profile changelog, either as of the purchase's arrival or from the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.text import joined_text
from keyflow.operators.joins import lookup_as_of, lookup_snapshot
from keyflow.operators.scans import last_before
from keyflow.operators.sinks import fan_out
from keyflow.operators.tables import count_by_key, latest_by_key
from keyflow.plans.colors import CURRENT_VOTE_PER_USER_SQL
from keyflow.session import run_folder
from keyflow.sources.logs import distinct_records, read_named_log, write_keyed_log

PURCHASE_LOG = "purchase_events"
PROFILE_LOG = "profile_updates"

ENRICHED_COLUMNS = ["user", "purchase_partition", "purchase_offset", "value"]


def purchases_of(log: DataFrame) -> DataFrame:
    """Distinct purchase records with a user and a purchase text."""
    return distinct_records(log.select("key", "value", "topic", "partition", "offset", "timestamp")) \
        .where(F.col("key").isNotNull() & F.col("value").isNotNull())


def enrich_as_of(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left as-of enrichment with a ``matched`` flag and the matched ``city``."""
    looked = lookup_as_of(purchases_of(purchases), profiles, "key", "value")
    city = F.col("found.value")
    return looked.select(F.col("key").alias("user"), F.col("partition").alias("purchase_partition"),
                         F.col("offset").alias("purchase_offset"),
                         joined_text(F.col("value"), city).alias("value"),
                         city.isNotNull().alias("matched"), city.alias("city"))


def enrich_snapshot(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left enrichment against the final profile table (last update in
    the user's own record order; a final delete leaves no city)."""
    looked = lookup_snapshot(purchases_of(purchases), profiles, "key", "value")
    city = F.col("found.value")
    return looked.select(F.col("key").alias("user"), F.col("partition").alias("purchase_partition"),
                         F.col("offset").alias("purchase_offset"),
                         joined_text(F.col("value"), city).alias("value"),
                         city.isNotNull().alias("matched"))


def _logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_named_log(spark, folder, PURCHASE_LOG), read_named_log(spark, folder, PROFILE_LOG)


def purchase_enrichment_left_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the buyer's city as of its arrival, or null."""
    return enrich_as_of(*_logs(spark, folder)).select(*ENRICHED_COLUMNS)


def purchase_enrichment_inner_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that found a city at their arrival, with that city."""
    return enrich_as_of(*_logs(spark, folder)).where("matched").select(*ENRICHED_COLUMNS)


def purchase_enrichment_left_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the buyer's final city, or null."""
    return enrich_snapshot(*_logs(spark, folder)).select(*ENRICHED_COLUMNS)


def purchase_enrichment_inner_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of users with a final city, with that city."""
    return enrich_snapshot(*_logs(spark, folder)).where("matched").select(*ENRICHED_COLUMNS)


ENRICHED_LOG_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("purchase_partition", T.IntegerType()),
    T.StructField("purchase_offset", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("matched", T.BooleanType()), T.StructField("partition", T.IntegerType()),
])


def write_enriched_logs(enriched: DataFrame, out: str, buckets: int = 8) -> None:
    """Write the inner (matched) and left (all) outputs as logs keyed by user,
    from one lookup per purchase."""
    cols = ENRICHED_COLUMNS + ["matched"]
    order = [F.col("purchase_partition"), F.col("purchase_offset")]
    fan_out(enriched.select(*cols), [
        lambda d: write_keyed_log(d.where("matched"), f"{out}/inner", buckets, key="user", order=order),
        lambda d: write_keyed_log(d, f"{out}/left", buckets, key="user", order=order),
    ])


def purchase_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment job: one as-of lookup per purchase, written as an inner
    and a left output log; returns the left log with its matched flag."""
    out = run_folder(spark, "purchase-enrichment")
    write_enriched_logs(enrich_as_of(*_logs(spark, folder)), out)
    left = spark.read.schema(ENRICHED_LOG_SCHEMA).parquet(f"{out}/left")
    return left.select(*ENRICHED_COLUMNS, "matched")


def purchases_per_city_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched purchases per city as matched at purchase time (null city for
    purchases without one)."""
    enriched = enrich_as_of(*_logs(spark, folder))
    return enriched.groupBy("city").agg(F.count(F.lit(1)).alias("purchases"))


def purchases_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase records per user."""
    purchases = purchases_of(read_named_log(spark, folder, PURCHASE_LOG))
    return count_by_key(purchases, "key", "purchases").withColumnRenamed("key", "user")


def profile_table(profiles: DataFrame) -> DataFrame:
    """Compacted profile changelog: latest record per user in the user's own
    record order, deletes kept as markers."""
    latest = latest_by_key(profiles, "key", ["value", "partition", "offset"], out="u")
    return latest.select(F.col("key").alias("user"), F.col("u.value").alias("city"),
                         F.col("u.value").isNull().alias("deleted"),
                         F.col("u.partition").alias("partition"), F.col("u.offset").alias("offset"))


def latest_city_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The profile changelog as a lookup table: current city per user, deleted
    users removed."""
    table = profile_table(read_named_log(spark, folder, PROFILE_LOG))
    return table.where(~F.col("deleted")).select("user", "city", "partition", "offset")


def compacted_profile_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the profile log and write the compacted log; returns it as
    read back."""
    table = profile_table(read_named_log(spark, folder, PROFILE_LOG))
    out = run_folder(spark, "compacted-profiles")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("user", "city", "deleted", "partition", "offset")


def city_periods(profiles: DataFrame) -> DataFrame:
    """The profile changelog as a dated table: ``user``, ``city``, ``valid_from`` and
    ``valid_to`` (exclusive; null while it lasts), one row per unbroken stay in a city.

    Of updates at one time the last counts. Two ordered scans, one forwards and one
    backwards, find the updates that change the city and when the next one does."""
    last = F.max_by(F.struct(F.col("value").alias("city")), F.struct("partition", "offset"))
    updates = profiles.where("key IS NOT NULL").groupBy(F.col("key").alias("user"), "timestamp").agg(last.alias("now"))
    before = last_before(updates, ["user"], [F.col("timestamp")], F.col("now"), "before", inclusive=False)
    changes = before.where(~F.col("now.city").eqNullSafe(F.col("before.city"))).select("user", "timestamp", "now")
    ended = last_before(changes, ["user"], [-F.unix_micros("timestamp")], F.struct("timestamp"), "next", inclusive=False)
    return ended.where("now.city IS NOT NULL").select(
        "user", "now.city", F.col("timestamp").alias("valid_from"), F.col("next.timestamp").alias("valid_to"))


def profile_city_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Which city each user had, from when until when."""
    return city_periods(read_named_log(spark, folder, PROFILE_LOG))


# --- reference SQL (DuckDB dialect) ---------------------------------------------
# As-of matching stated with a group number: every profile update starts a new
# group of the user's rows in arrival order, and a purchase takes the city of
# the update that opened its group.

_ASOF_SQL = """
WITH p AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM purchase_events
           WHERE key IS NOT NULL AND value IS NOT NULL),
u AS (SELECT key, value, "partition", "offset", "timestamp" FROM profile_updates WHERE key IS NOT NULL),
e AS (SELECT key, "timestamp", 0 AS side, "partition", "offset", value AS city, NULL AS purchase FROM u
      UNION ALL
      SELECT key, "timestamp", 1 AS side, "partition", "offset", NULL AS city, value AS purchase FROM p),
g AS (SELECT *, sum(1 - side) OVER (PARTITION BY key ORDER BY "timestamp", side, "partition", "offset"
                                    ROWS UNBOUNDED PRECEDING) AS grp FROM e),
c AS (SELECT *, first_value(city) OVER (PARTITION BY key, grp
                                        ORDER BY "timestamp", side, "partition", "offset") AS cur
      FROM g),
a AS (SELECT key AS "user", "partition" AS purchase_partition, "offset" AS purchase_offset,
             purchase || ' -> ' || coalesce(CASE WHEN grp > 0 THEN cur END, 'null') AS value,
             grp > 0 AND cur IS NOT NULL AS matched,
             CASE WHEN grp > 0 THEN cur END AS city
      FROM c WHERE side = 1)
"""

PURCHASE_ENRICHMENT_LEFT_ASOF_SQL = _ASOF_SQL + """
SELECT "user", purchase_partition, purchase_offset, value FROM a
"""

PURCHASE_ENRICHMENT_INNER_ASOF_SQL = _ASOF_SQL + """
SELECT "user", purchase_partition, purchase_offset, value FROM a WHERE matched
"""

PURCHASE_ENRICHMENT_SQL = _ASOF_SQL + """
SELECT "user", purchase_partition, purchase_offset, value, matched FROM a
"""

PURCHASES_PER_CITY_ASOF_SQL = _ASOF_SQL + """
SELECT city, count(*) AS purchases FROM a GROUP BY city
"""

PROFILE_CITY_PERIODS_SQL = """
WITH u AS (SELECT key, "timestamp" AS t, arg_max([value], ("partition", "offset"))[1] AS city
           FROM profile_updates WHERE key IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(city) OVER (PARTITION BY key ORDER BY t) AS was FROM u),
d AS (SELECT *, lead(t) OVER (PARTITION BY key ORDER BY t) AS valid_to FROM c WHERE city IS DISTINCT FROM was)
SELECT key AS "user", city, t AS valid_from, valid_to FROM d WHERE city IS NOT NULL
"""

_SNAPSHOT_SQL = """
WITH p AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM purchase_events
           WHERE key IS NOT NULL AND value IS NOT NULL),
m AS (SELECT key, count(DISTINCT "partition") > 1 AS multi FROM profile_updates GROUP BY key),
l AS (SELECT u.key, u.value AS city,
             row_number() OVER (PARTITION BY u.key
                                ORDER BY CASE WHEN m.multi THEN u."timestamp" END DESC NULLS LAST,
                                         u."partition" DESC, u."offset" DESC) AS rn
      FROM profile_updates u JOIN m USING (key)),
s AS (SELECT p.key AS "user", p."partition" AS purchase_partition, p."offset" AS purchase_offset,
             p.value || ' -> ' || coalesce(l.city, 'null') AS value, l.city IS NOT NULL AS matched
      FROM p LEFT JOIN l ON l.key = p.key AND l.rn = 1)
"""

PURCHASE_ENRICHMENT_LEFT_SNAPSHOT_SQL = _SNAPSHOT_SQL + """
SELECT "user", purchase_partition, purchase_offset, value FROM s
"""

PURCHASE_ENRICHMENT_INNER_SNAPSHOT_SQL = _SNAPSHOT_SQL + """
SELECT "user", purchase_partition, purchase_offset, value FROM s WHERE matched
"""

PURCHASES_PER_USER_SQL = """
SELECT key AS "user", count(*) AS purchases
FROM (SELECT DISTINCT key, topic, "partition", "offset" FROM purchase_events
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key
"""

_PROFILE_TABLE_SQL = """
WITH u AS (SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM profile_updates
           WHERE key IS NOT NULL),
m AS (SELECT key, count(DISTINCT "partition") > 1 AS multi FROM u GROUP BY key),
o AS (SELECT u.*, row_number() OVER (PARTITION BY u.key
                                     ORDER BY CASE WHEN m.multi THEN u."timestamp" END DESC NULLS LAST,
                                              u."partition" DESC, u."offset" DESC) AS rn
      FROM u JOIN m USING (key))
"""

LATEST_CITY_PER_USER_SQL = _PROFILE_TABLE_SQL + """
SELECT key AS "user", value AS city, "partition", "offset" FROM o WHERE rn = 1 AND value IS NOT NULL
"""

COMPACTED_PROFILE_LOG_SQL = _PROFILE_TABLE_SQL + """
SELECT key AS "user", value AS city, value IS NULL AS deleted, "partition", "offset"
FROM o WHERE rn = 1
"""

# One row per user with a city, a colour or a purchase, from the three logs.
USER_OVERVIEW_SQL = f"""
SELECT "user", city, color, coalesce(purchases, 0) AS purchases
FROM (SELECT "user", city FROM ({LATEST_CITY_PER_USER_SQL})) c
FULL JOIN (SELECT "user", color FROM ({CURRENT_VOTE_PER_USER_SQL})) v USING ("user")
FULL JOIN ({PURCHASES_PER_USER_SQL}) p USING ("user")
"""
