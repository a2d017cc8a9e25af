"""Following a log as a consumer group does: in small batches from a position onwards.

A batch holds a bounded number of records, however the log is cut into files, and is committed
together with the positions reached by it. A follower that stops or fails goes on after the
last batch committed. Batches are so small that a job for each would take far longer than its
records do. So unread records are cut into batches and written many batches at a time, in
parallel; then the batches are committed one after the other.
"""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.outputs import BATCH, Publisher, published
from keyflow.operators.tables import PLACE, numbered_rows
from keyflow.sources.logs import COORDINATES, distinct_records, reached_positions, read_log, unread_records

RECORDS_PER_BATCH = 100
BATCHES_PER_WRITE = 5000


def end_positions(log: DataFrame) -> list[list]:
    """Positions behind the last record of each partition, to follow new records only."""
    return reached_positions(log, [])


def in_batches(records: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The records with the number of their batch as ``_batch``, from 0 on, and the number of batches.

    Batches are cut from the order of coordinates, each of ``size`` records but for the last, so
    the same records always give the same batches."""
    rows, count = numbered_rows(records, *COORDINATES)
    return rows.withColumn(BATCH, F.floor(F.col(PLACE) / size)).drop(PLACE), -(-count // size)


def follow_log(spark: SparkSession, path: str, out: str, start: list[list] | None = None, size: int = RECORDS_PER_BATCH,
               batches: int = BATCHES_PER_WRITE, pause: float | None = None) -> None:
    """Appends the records of the log at ``path`` to the log ``records`` under ``out``, at most
    ``size`` of them in a batch. ``batches`` of them are written at a time.

    The first run begins at ``start`` (topic, partition, next offset), and with the first record of
    partitions that it doesn't name; later runs go on after the last batch. Returns when all
    records have been read, or with ``pause`` looks again for new ones after so many seconds."""
    publisher, before = Publisher(spark, out), published(spark, out)
    positions = before.notes["positions"] if before else start or []
    number = before.batch + 1 if before else 0
    while True:
        unread = distinct_records(unread_records(read_log(spark, path), positions))
        records, count = in_batches(unread, size)
        for done in range(0, count, batches):
            some = records.where(F.col(BATCH).between(done, done + batches - 1))
            reached = defaultdict(dict)
            for r in some.groupBy(BATCH, "topic", "partition").agg((F.max("offset") + 1).alias("end")).collect():
                reached[r[BATCH]][r.topic, r.partition] = r.end
            rows = publisher.prepare("records", some.withColumn(BATCH, F.col(BATCH) - done + number), number, number + len(reached) - 1)
            for _, ends in sorted(reached.items()):
                positions = [[*at, end] for at, end in ({(t, p): end for t, p, end in positions} | ends).items()]
                publisher.publish(number, logs={"records": rows}, notes={"positions": positions})
                number += 1
        if not count:
            if pause is None:
                return
            time.sleep(pause)
