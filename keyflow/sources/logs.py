"""Logs as tables: scanning, de-duplicating, replaying and writing records.

A log is a folder of Parquet files whose rows are records of the envelope
``RECORD_SCHEMA`` (key, value, topic, partition, offset, timestamp). A record is
identified by its coordinates (topic, partition, offset). Captures are
at-least-once, so the same record can appear more than once as identical rows;
``distinct_records`` keeps each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

COORDINATES = ["topic", "partition", "offset"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan a log with the fixed record schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_named_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of a folder of logs."""
    return read_log(spark, table_path(folder, name))


def distinct_records(df: DataFrame, coordinates: list[str] | None = None) -> DataFrame:
    """Keep each record once. Rows with equal coordinates are copies of one
    record, so any of them may stand for it."""
    return df.dropDuplicates(coordinates or COORDINATES)


def arrival_seq(ts: str = "timestamp", partition: str = "partition",
                offset: str = "offset") -> Column:
    """Arrival order as one comparable struct, for ``max_by`` and ``min_by``."""
    return F.struct(F.col(ts).alias("ts"), F.col(partition).alias("p"),
                    F.col(offset).alias("o"))


def replay(df: DataFrame, partition: int, start_offset: int, count: int) -> DataFrame:
    """The first ``count`` records of one partition at or after
    ``start_offset``, in offset order. Offsets may have gaps, so the bound is a
    row count, not an offset range. The filter reaches the Parquet scan."""
    part = df.where((F.col("partition") == partition) & (F.col("offset") >= start_offset))
    return distinct_records(part).orderBy("offset").limit(count)


POSITION = "topic string, partition int, next_offset long"
MAX_RANGES = 500


def unread_records(log: DataFrame, positions: list[list]) -> DataFrame:
    """Records at or after the position of their partition (topic, partition, next offset), and
    all records of partitions without one. The filter reaches the Parquet scan."""
    if not positions:
        return log
    known = log.sparkSession.createDataFrame(positions, POSITION)
    unread = (log.join(F.broadcast(known), ["topic", "partition"], "left")  # a row for each partition of the log
              .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).select(log.columns))
    if len(positions) > MAX_RANGES:
        return unread
    later = ~F.col("partition").isin([p for _, p, _ in positions])
    for topic, partition, next_offset in positions:
        later |= (F.col("partition") == partition) & (F.col("offset") >= next_offset)
    return unread.where(later | ~F.col("topic").isin([t for t, _, _ in positions]))


def reached_positions(read: DataFrame, before: list[list]) -> list[list]:
    """Positions after reading the records ``read``; those of partitions without new records stay."""
    ends = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).collect()
    return [[*at, end] for at, end in ({(t, p): n for t, p, n in before} | {(t, p): n for t, p, n in ends}).items()]


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append records (any envelope columns) to a log folder."""
    df.write.mode(mode).parquet(path)


def read_written_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a log written by this library, with its schema."""
    return spark.read.schema(schema).parquet(path)


def bucket_of(key: Column, buckets: int) -> Column:
    """Partition of a key in a keyed log: equal keys share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_keyed_log(df: DataFrame, path: str, buckets: int, key: str = "key",
                    order: list[Column] | None = None, mode: str = "append") -> None:
    """Write records to a keyed log of ``buckets`` partitions (folders
    ``partition=N``): every record of a key lands in the same partition.

    With ``order`` (a per-record order such as the source coordinates), rows
    are range-partitioned by (partition, order): a partition that holds a hot
    key is written by several tasks, each file holding a contiguous, sorted
    range of it. Without it, one task writes each partition."""
    routed = df.withColumn("partition", bucket_of(F.col(key), buckets))
    if order:
        tasks = max(buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
        routed = (routed.repartitionByRange(tasks, F.col("partition"), *order)
                  .sortWithinPartitions("partition", *order))
    else:
        routed = routed.repartition(buckets, "partition")
    routed.write.mode(mode).partitionBy("partition").parquet(path)


def write_kafka_log(df: DataFrame, servers: str, topic: str, key: str | None = "key",
                    value: str = "value", **options: str) -> None:
    """Append records to a Kafka topic: keyed when ``key`` is given (the
    producer puts equal keys in one partition), unkeyed otherwise. Keys and values
    are text or bytes. Needs the
    Kafka connector on the classpath; not exercised by the tests."""
    cols = [F.col(value).alias("value")]
    if key is not None:
        cols.insert(0, F.col(key).alias("key"))
    writer = (df.select(*cols).write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def report_columns() -> list[Column]:
    """What a delivery report says about the distinct records of a partition."""
    return [F.count("*").alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")]


def delivery_report(logs: list[DataFrame]) -> DataFrame:
    """Per (topic, partition): distinct records, offset range and time range."""
    cols = ["topic", "partition", "offset", "timestamp"]
    union = logs[0].select(*cols)
    for other in logs[1:]:
        union = union.unionByName(other.select(*cols))
    return (
        distinct_records(union)
        .groupBy("topic", "partition")
        .agg(*report_columns())
    )
