"""Outputs of a job that change together, batch by batch.

A job may write several outputs and remember how far it has read. If it fails half-way,
readers must not see one of them ahead of another. So all outputs of a job share a folder:
a batch first writes its data there and then, as one small file, a commit that names
everything that counts. Readers follow the newest commit; data without one is invisible, and
the batch that is run again after a failure replaces it. A batch that comes again after its
commit changes nothing.

There are two kinds of outputs. A *log* only grows. A *table* has keys, and a batch holds at
most one update for each, which may delete it (``deleted``). The updates of a table lie in
parts, and reading it takes the last update of every key. When there are eight parts of one
size class, they are merged into one of the next class, so a table has few parts however many
batches it has seen, and a row is rewritten only as often as there are classes. Merged parts
are sorted by key, so lookups of few keys read few of their files.

Small batches would spend all their time on starting jobs. So the rows of many batches can be
written at once (``Publisher.prepare``) and then published batch by batch: each still shows
with its own commit only, and what was prepared but not published never does.

One writer at a time may add to a folder.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import run_folder

BATCH = "_batch"
DELETED = "deleted"
MERGED_PARTS = 8
# Replaced parts and commits stay readable for so many more batches.
GRACE = 20


def _file(spark: SparkSession, path: str):
    """A path and its file system, which may be any that Spark can reach."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Prepared(NamedTuple):
    """Rows of the batches ``first`` to ``last`` of one output, written but not yet visible."""

    first: int
    last: int
    schema: T.StructType


class Published(NamedTuple):
    """What one commit shows: outputs read from it belong to the same batch."""

    spark: SparkSession
    folder: str
    batch: int
    owner: str
    first: int  # the owner's batch 0
    outputs: dict[str, dict]
    notes: dict

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(self.outputs[name]["schema"])

    def updates(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """Rows of a table's parts, with the number of the batch that each is from."""
        parts = [part for part, _ in self.outputs[name]["parts"]] if parts is None else parts
        schema = T.StructType([*self.schema(name).fields, T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{name}/{part}" for part in parts])

    def read(self, name: str, with_batch: bool = False) -> DataFrame:
        """All rows of a log, or the current rows of a table."""
        output = self.outputs[name]
        if output["keys"] is None:
            schema = T.StructType([*self.schema(name).fields, T.StructField(BATCH, T.LongType()), T.StructField("batch_id", T.LongType())])
            rows = (self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col("batch_id") <= self.batch)
                    .withColumn(BATCH, F.coalesce(BATCH, "batch_id")).where(F.col(BATCH) <= self.batch))
            for first, end in output.get("cuts", []):
                rows = rows.where((F.col("batch_id") != first) | (F.col(BATCH) < end))
            rows = rows.drop("batch_id")
        else:
            rows = self.updates(name).where(F.col(BATCH) <= self.batch)
            if len(output["parts"]) > 1 or "prepared" in output:
                rows = last_updates(rows, output["keys"])
            if DELETED in rows.columns:
                rows = rows.where(~F.coalesce(DELETED, F.lit(False))).drop(DELETED)
        return rows if with_batch else rows.drop(BATCH)


def last_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The update of the last batch for each key."""
    rest = [F.col(c) for c in updates.columns if c not in (*keys, BATCH)]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest, BATCH), BATCH).alias("_last"))
    return last.select(*[c if c in keys else F.col(f"_last.{c}") for c in updates.columns])


def published(spark: SparkSession, folder: str) -> Published | None:
    """The newest commit of a folder; None before the first."""
    files, commits = _file(spark, f"{folder}/_commits")
    if not files.exists(commits):
        return None
    names = [status.getPath().getName() for status in files.listStatus(commits)]
    newest = max((name for name in names if name.isdigit()), default=None)
    if newest is None:
        return None
    stream = files.open(_file(spark, f"{folder}/_commits/{newest}")[1])
    try:
        content = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Published(spark, folder, **content)


def _size_class(batches: int) -> int:
    return int(math.log(batches, MERGED_PARTS) + 1e-9)


def _merge_from(parts: list[list]) -> int:
    """Position of the first part of those at the end that should become one."""
    sizes, first = [n for _, n in parts], len(parts) - 1
    while len(sizes) >= MERGED_PARTS and len({_size_class(n) for n in sizes[-MERGED_PARTS:]}) == 1:
        sizes[-MERGED_PARTS:] = [sum(sizes[-MERGED_PARTS:])]
        first = len(sizes) - 1
    return first


class Publisher:
    """Adds batches to the outputs in ``folder``.

    ``owner`` names what numbers the batches, such as a stream's checkpoint: a job with other
    numbers can't add to the folder by mistake. It can take the folder over with ``hand_over``."""

    def __init__(self, spark: SparkSession, folder: str, owner: str = ""):
        self.spark, self.folder, self.owner = spark, folder.rstrip("/"), owner
        self._made: set[str] = set()
        self._replaced: list[tuple[int, str]] = []
        self._newest: Published | None = None
        # looked up once, since small batches are committed by the thousand
        self._path, self._files = spark._jvm.org.apache.hadoop.fs.Path, _file(spark, self.folder)[0]

    def prepare(self, name: str, rows: DataFrame, first: int, last: int, table: bool = False) -> Prepared:
        """Writes the rows of the batches ``first`` to ``last`` of a log or table in one job; their
        column ``_batch`` says which batch each belongs to. Pass the result to ``publish``, in place
        of rows, for each of these batches in turn."""
        self._newest = published(self.spark, self.folder)
        shift = self._newest.first if self._newest else 0
        self._write(rows.withColumn(BATCH, F.col(BATCH) + shift), name, f"{'' if table else 'batch_id='}{first + shift}")
        return Prepared(first + shift, last + shift, rows.drop(BATCH).schema)

    def publish(self, batch: int, logs: dict[str, DataFrame] | None = None,
                tables: dict[str, tuple[DataFrame, list[str]]] | None = None, notes: dict | None = None) -> bool:
        """Adds a batch: rows for logs, and updates with their keys for tables. ``notes`` are
        kept with the commit. Returns False if the batch was committed before."""
        given = {**(logs or {}), **{name: rows for name, (rows, _) in (tables or {}).items()}}
        prepared = {name: [rows.first, rows.last] for name, rows in given.items() if isinstance(rows, Prepared)}
        # prepared batches follow each other, so the commit before is known
        before = prepared and self._newest or published(self.spark, self.folder)
        if before and before.owner != self.owner:
            raise ValueError(f"{self.folder} belongs to {before.owner!r}")
        batch += before.first if before else 0
        if before and before.batch >= batch:
            return False
        outputs = dict(before.outputs) if before else {}
        self._cut_off(outputs, batch, prepared)
        for name, rows in (logs or {}).items():
            if name not in prepared:
                rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch}")
            outputs[name] = {"keys": None, "schema": rows.schema.jsonValue(), "parts": [], "cuts": outputs.get(name, {}).get("cuts", [])}
        for name, (rows, keys) in (tables or {}).items():
            if name in prepared:
                if outputs.get(name, {}).get("prepared") != prepared[name]:
                    self._add_prepared(name, rows, keys, outputs, batch)
                continue
            self._write(rows.withColumn(BATCH, F.lit(batch).cast("bigint")), name, str(batch))
            parts = [*outputs.get(name, {"parts": []})["parts"], [str(batch), 1]]
            outputs[name] = {"keys": keys, "schema": rows.schema.jsonValue(), "parts": parts}
            self._merge(name, outputs, batch)
        for name, batches in prepared.items():
            outputs[name] = {**outputs[name], "prepared": batches}
        self._commit({"batch": batch, "owner": self.owner, "first": before.first if before else 0,
                      "outputs": outputs, "notes": notes or {}})
        self._clean_up(batch)
        return True

    def _write(self, rows: DataFrame, name: str, part: str) -> None:
        path = f"{self.folder}/{name}/{part}"
        rows.write.mode("overwrite").parquet(path)
        self._made.add(path)

    def hand_over(self, owner: str) -> None:
        """Lets another owner go on, whose next batch is its number 0. The outputs stay."""
        now = published(self.spark, self.folder)
        self.owner = owner
        self._cut_off(now.outputs, now.batch + 1, {})
        self._commit({"batch": now.batch + 1, "owner": owner, "first": now.batch + 2, "outputs": now.outputs, "notes": now.notes})

    def _cut_off(self, outputs: dict[str, dict], batch: int, going_on: dict[str, list[int]]) -> None:
        """Hides what was prepared for ``batch`` and later ones, unless this preparation goes on."""
        for name, output in outputs.items():
            first, last = output.get("prepared", (0, -1))
            if last < batch or going_on.get(name) == [first, last]:
                continue
            outputs[name] = output = {**output, "prepared": [first, batch - 1]}
            if output["keys"] is None:
                output["cuts"] = [*output["cuts"], [first, batch]]
                continue
            part, seen = f"{first}-{batch - 1}", Published(self.spark, self.folder, batch, self.owner, 0, outputs, {})
            self._write(seen.updates(name, [str(first)]).where(F.col(BATCH) < batch), name, part)
            output["parts"] = [*output["parts"][:-1], [part, batch - first]]
            self._replaced.append((batch, f"{self.folder}/{name}/{first}"))

    def _add_prepared(self, name: str, rows: Prepared, keys: list[str], outputs: dict[str, dict], batch: int) -> None:
        """Adds a part of which later batches are not visible yet, so older parts are merged without it."""
        outputs[name] = {"keys": keys, "schema": rows.schema.jsonValue(), "parts": outputs.get(name, {"parts": []})["parts"]}
        if outputs[name]["parts"]:
            self._merge(name, outputs, batch)
        outputs[name]["parts"] = [*outputs[name]["parts"], [str(rows.first), rows.last - rows.first + 1]]

    def _merge(self, name: str, outputs: dict[str, dict], batch: int) -> None:
        output = outputs[name]
        keys, first = output["keys"], _merge_from(output["parts"])
        merged = output["parts"][first:]
        if len(merged) == 1:
            return
        seen = Published(self.spark, self.folder, batch, self.owner, 0, outputs, {})
        rows = last_updates(seen.updates(name, [part for part, _ in merged]), keys)
        if first == 0 and DELETED in rows.columns:  # nothing older is left to delete
            rows = rows.where(~F.coalesce(DELETED, F.lit(False)))
        if keys:
            rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        part = f"{merged[0][0].split('-')[0]}-{batch}"
        self._write(rows, name, part)
        output["parts"] = [*output["parts"][:first], [part, sum(n for _, n in merged)]]
        self._replaced += [(batch, f"{self.folder}/{name}/{part}") for part, _ in merged]

    def _commit(self, content: dict) -> None:
        batch = content["batch"]
        path = f"{self.folder}/_commits/{batch:015d}"
        draft = self._path(f"{self.folder}/_commits/_{batch}")
        stream = self._files.create(draft, True)
        stream.write(json.dumps(content).encode())
        stream.close()
        if not self._files.rename(draft, self._path(path)):
            raise OSError(f"could not commit {path}")
        self._newest = Published(self.spark, self.folder, **content)
        self._made.add(path)
        self._replaced.append((batch, path))

    def _clean_up(self, batch: int) -> None:
        """Deletes what was replaced ``GRACE`` batches ago, if this object wrote it."""
        old = [path for at, path in self._replaced if at + GRACE <= batch]
        self._replaced = [(at, path) for at, path in self._replaced if at + GRACE > batch]
        for path in self._made.intersection(old):
            self._files.delete(self._path(path), True)
            self._made.remove(path)


def publish_once(job: str, **tables: tuple[DataFrame, list[str]]) -> Published:
    """The tables that one run of a job publishes, in a new work folder."""
    spark = next(iter(tables.values()))[0].sparkSession
    publisher = Publisher(spark, run_folder(spark, job))
    publisher.publish(0, tables=tables)
    return published(spark, publisher.folder)
