"""Lookup joins of a stream of records against a changelog table.

Two views of "the table a record sees":

* ``snapshot``: the table is loaded in full first, so every record sees each
  key's final value. This is a plain equi-join against the latest value per
  key; Spark broadcasts the table side only when its measured size is under
  the broadcast threshold (adaptive execution), otherwise it sort-merge joins
  with skewed partitions split.
* ``as_of``: a record sees the table as it stood at the record's arrival. Both
  logs are tagged and unioned, and a per-key ordered scan carries the latest
  update forward to each record (``keyflow.operators.scans.last_before``),
  which splits hot keys into chunks.

A null table value is a delete: the key has no value from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scans import last_before
from keyflow.operators.tables import latest_by_key


def lookup_as_of(stream: DataFrame, table: DataFrame, key: str, value: str,
                 out: str = "found", ts: str = "timestamp", partition: str = "partition",
                 offset: str = "offset") -> DataFrame:
    """Add to each ``stream`` row a struct ``out`` holding the ``table`` row's
    ``value`` current at the stream row's arrival (null struct: no update yet).

    Both inputs carry ``key``, ``value``, ``ts``, ``partition``, ``offset``.
    Order is (timestamp, side, partition, offset); at equal time a table update
    goes before a stream record. ``out.value`` is null after a delete."""
    upd = table.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(ts).alias("_ts"), F.lit(0).alias("_side"),
        F.col(partition).alias("_p"), F.col(offset).alias("_o"),
        F.struct(F.col(value).alias("value")).alias("_upd"))
    carried = [c for c in stream.columns if c not in (key, ts, partition, offset)]
    probes = stream.select(
        F.col(key).alias("_k"), F.col(ts).alias("_ts"), F.lit(1).alias("_side"),
        F.col(partition).alias("_p"), F.col(offset).alias("_o"),
        F.lit(None).cast("struct<value:string>").alias("_upd"),
        F.struct(*[F.col(c) for c in carried]).alias("_row"))
    both = probes.unionByName(upd, allowMissingColumns=True)
    scanned = last_before(both, ["_k"], [F.col("_ts"), F.col("_side"), F.col("_p"), F.col("_o")],
                          F.col("_upd"), out)
    restored = {key: F.col("_k"), ts: F.col("_ts"), partition: F.col("_p"), offset: F.col("_o")}
    return scanned.where(F.col("_side") == 1).select(
        *[(restored[c] if c in restored else F.col(f"_row.{c}")).alias(c) for c in stream.columns], out)


def lookup_snapshot(stream: DataFrame, table: DataFrame, key: str, value: str,
                    out: str = "found", **order_kw) -> DataFrame:
    """Add to each ``stream`` row a struct ``out`` holding the final ``table``
    value of its key (null struct: the key never appeared). ``order_kw`` picks
    the table's record order (see ``latest_by_key``)."""
    latest = latest_by_key(table, key, [value], out=out, **order_kw)
    return stream.join(latest, key, "left")
