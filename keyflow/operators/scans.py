"""Ordered per-key scans that stay balanced when one key holds much of the data.

A running total or a "latest value so far" per key is a window over the key's
records in order. Spark evaluates a window by putting every row of a key in one
task, so a key that holds a third of a log would make one task do a third of
the work. These scans cut the data into chunks instead:

1. The rows are range-partitioned by key and order, so each partition holds a
   contiguous stretch of the sorted data, and a frequent key spans several of
   them. The partition number becomes the row's chunk. The number of chunks
   follows the data (adaptive execution merges small ones).
2. The chunked rows are checkpointed: the chunks stay fixed, and the steps below
   read them instead of repeating the work before them.
3. The window runs per key and chunk.
4. Each key and chunk is reduced to a total or last value, and a chunk takes over
   what earlier chunks of its key hold. Only the first key of a chunk can have
   begun in an earlier one, so there is at most one such row per chunk; they
   are broadcast.

Where most keys are rare, a running sum can leave them whole and cut up the frequent ones
only (``many_keys``), so most rows are shuffled once instead of twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import checkpoint_root

CHUNK = "_chunk"


def in_chunks(df: DataFrame, keys: list[str], order_by: list[Column], chunks: int | None = None) -> DataFrame:
    """``df`` with the number of each row's chunk, checkpointed. Chunks never
    decrease along ``keys`` and ``order_by``."""
    checkpoint_root(df.sparkSession)
    by = [*map(F.col, keys), *order_by]
    ranged = df.repartitionByRange(chunks, *by) if chunks else df.repartitionByRange(*by)
    return ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint()


def _window(keys: list[str], order_by: list[Column], last: int = Window.currentRow):
    return Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, last)


def with_frequent_keys(df: DataFrame, keys: list[str], tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``df``, checkpointed, and its keys with more rows than a task has on average. There are
    fewer of these than tasks, at any size of the data."""
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    share = counts.agg((F.sum("_rows") / tasks).alias("_share"))  # one row
    frequent = counts.crossJoin(F.broadcast(share)).where(F.col("_rows") > F.col("_share"))
    return rows, frequent.select(*keys).checkpoint()


def running_sum(df: DataFrame, keys: list[str], order_by: list[Column], value: Column,
                out: str, chunks: int | None = None, many_keys: bool = False) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including
    this one in ``order_by`` order. Keys must be non-null. ``many_keys`` suits
    data in which few keys, if any, are frequent."""
    if many_keys:
        rows, frequent = with_frequent_keys(df, keys, chunks)
        rare = rows.join(F.broadcast(frequent), keys, "left_anti").withColumn(out, F.sum(value).over(_window(keys, order_by)))
        if frequent.isEmpty():
            return rare
        often = rows.join(F.broadcast(frequent), keys, "left_semi")
        return rare.unionByName(running_sum(often, keys, order_by, value, out, chunks))
    rows = in_chunks(df.withColumn("_v", value), keys, order_by, chunks)
    totals = rows.groupBy(*keys, CHUNK).agg(F.sum("_v").alias("_total"))
    carry = totals.select(*keys, CHUNK, F.sum("_total").over(_window(keys, [F.col(CHUNK)], -1)).alias("_carry"))
    scanned = rows.withColumn(out, F.sum("_v").over(_window([*keys, CHUNK], order_by)))
    return (scanned.join(F.broadcast(carry.where("_carry IS NOT NULL")), [*keys, CHUNK], "left")
            .withColumn(out, F.col(out) + F.coalesce("_carry", F.lit(0))).drop("_v", "_carry", CHUNK))


def last_before(df: DataFrame, keys: list[str], order_by: list[Column], item: Column,
                out: str, inclusive: bool = True, chunks: int | None = None) -> DataFrame:
    """Add ``out`` = the last non-null ``item`` among the key's rows before this
    one (and this one when ``inclusive``) in ``order_by`` order.

    ``item`` should be a struct, so that a null inside it (a delete) is still a
    value; rows where ``item`` is null are probes that only look back. Null keys
    must have no items."""
    rows = in_chunks(df.withColumn("_item", item), keys, order_by, chunks)
    place = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_by)])
    # a chunk without items has a null here, and still needs what came before it
    lasts = rows.groupBy(*keys, CHUNK).agg(F.max_by("_item", F.when(F.col("_item").isNotNull(), place)).alias("_last"))
    carry = lasts.select(*keys, CHUNK, F.last("_last", ignorenulls=True).over(_window(keys, [F.col(CHUNK)], -1)).alias("_carry"))
    upto = Window.currentRow if inclusive else -1
    scanned = rows.withColumn(out, F.last("_item", ignorenulls=True).over(_window([*keys, CHUNK], order_by, upto)))
    return (scanned.join(F.broadcast(carry.where("_carry IS NOT NULL")), [*keys, CHUNK], "left")
            .withColumn(out, F.coalesce(out, "_carry")).drop("_item", "_carry", CHUNK))


def last_before_in_key_order(df: DataFrame, keys: list[str], item: Column, out: str,
                             inclusive: bool = True, ts: str = "timestamp", partition: str = "partition",
                             offset: str = "offset", chunks: int | None = None) -> DataFrame:
    """``last_before`` in each key's own record order: offset order when the
    key's records sit in one partition, else (timestamp, partition, offset)."""
    spread = (df.groupBy(*keys).agg((F.min(partition) != F.max(partition)).alias("_spread"))
              .where("_spread"))
    order = [F.when(F.col("_spread"), F.col(ts)), F.col(partition), F.col(offset)]
    return last_before(df.join(spread, keys, "left"), keys, order, item, out, inclusive, chunks).drop("_spread")
