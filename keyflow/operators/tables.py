"""Tables built from logs: latest value per key, counts and sums per key,
regrouped counts with retraction, and one-row statistics.

All of these are aggregations, so Spark reduces each input partition before the
shuffle (partial aggregation) and a key that holds a large share of the log
costs no more than any other key.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import run_folder

from keyflow.sources.logs import arrival_seq


def latest_by_key(df: DataFrame, key: str, fields: list[str], out: str = "latest",
                  order: str = "key", ts: str = "timestamp", partition: str = "partition",
                  offset: str = "offset", extra: list[Column] | None = None) -> DataFrame:
    """One row per non-null key with ``out`` = struct of ``fields`` of the key's
    latest record.

    ``order="key"``: a key's records are ordered by offset when they all sit in
    one partition, else by (timestamp, partition, offset). ``order="arrival"``:
    always (timestamp, partition, offset). Repeated copies of a record do not
    change the result, so no de-duplication is needed. ``extra`` aggregates
    are computed in the same pass and kept as columns."""
    extra = extra or []
    item = F.struct(*[F.col(f) for f in fields])
    by_arrival = F.max_by(item, arrival_seq(ts, partition, offset))
    keyed = df.where(F.col(key).isNotNull())
    if order == "arrival":
        return keyed.groupBy(key).agg(by_arrival.alias(out), *extra)
    by_offset = F.max_by(item, F.struct(F.col(partition), F.col(offset)))
    return (keyed.groupBy(key)
            .agg(F.min(partition).alias("_pmin"), F.max(partition).alias("_pmax"),
                 by_offset.alias("_by_offset"), by_arrival.alias("_by_arrival"), *extra)
            .withColumn(out, F.when(F.col("_pmin") == F.col("_pmax"), F.col("_by_offset"))
                        .otherwise(F.col("_by_arrival")))
            .drop("_pmin", "_pmax", "_by_offset", "_by_arrival"))


def count_by_key(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def sum_by_key(df: DataFrame, key: str, value: Column, out: str) -> DataFrame:
    """64-bit sum of non-null ``value`` per non-null key; keys with only null
    values have no row."""
    return (df.where(F.col(key).isNotNull() & value.isNotNull())
            .groupBy(key).agg(F.sum(value.cast("bigint")).alias(out)))


def regroup_count(df: DataFrame, key: str, group: str, out: str = "count",
                  **order_kw) -> DataFrame:
    """Count keys per group of their latest record, keeping groups that were
    ever used with count 0: a key that moves leaves its old group (retraction)
    and joins the new one.

    ``group`` values must come from a bounded set (such as an allow-list): each
    key collects the set of groups it ever used."""
    per_key = latest_by_key(df, key, [group], out="_cur",
                            extra=[F.collect_set(group).alias("_ever")], **order_kw)
    return (per_key.select(F.explode("_ever").alias(group), F.col("_cur").getField(group).alias("_cur"))
            .groupBy(group)
            .agg(F.count_if(F.col(group) == F.col("_cur")).alias(out)))


def last_record(df: DataFrame, fields: list[str], seq: Column) -> DataFrame:
    """One row: the fields of the record with the greatest ``seq``; one row of
    nulls when ``df`` is empty."""
    item = F.struct(*[F.col(f) for f in fields])
    return df.agg(F.max_by(item, seq).alias("_last")).select(
        *[F.col("_last").getField(f).alias(f) for f in fields])


PLACE = "_place"


def numbered_rows(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """The rows with their place in the given order as ``_place``, from 0 on, and their number.

    They are sorted by many tasks, each of which numbers its own stretch, and written to the work
    folder, so that a place stays what it is."""
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "numbered")
    # the upper bits of these ids are the task, the lower 33 count its rows
    row = F.monotonically_increasing_id().alias(PLACE)
    df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", row).write.parquet(folder)
    rows = spark.read.schema(T.StructType([*df.schema, T.StructField(PLACE, T.LongType())])).parquet(folder)
    task = F.shiftright(PLACE, 33)
    counts = rows.groupBy(task.alias("task")).count().orderBy("task").collect()
    if not counts:
        return rows, 0
    ends = list(accumulate(r["count"] for r in counts))
    starts = F.create_map(*[F.lit(x).cast("long") for r, end in zip(counts, ends) for x in (r["task"], end - r["count"])])
    return rows.withColumn(PLACE, starts[task] + F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))), ends[-1]
