import os
import tempfile

from pyspark.sql import functions as F

from keyflow.plans.consumers import lag_of, positions_of
from keyflow.sources.logs import (RECORD_SCHEMA, delivery_report, read_written_log, replay,
                                  write_keyed_log, write_log)
from records import at, log


def _folder():
    return tempfile.mkdtemp(prefix="keyflow-test-")


def test_replay_counts_records_not_offsets(spark):
    dense = log(spark, [("k", f"m{o}", 0, o, o) for o in range(30)] + [("k", "x", 1, 20, 1)])
    assert [r.offset for r in replay(dense, 0, 15, 10).collect()] == list(range(15, 25))
    sparse = log(spark, [(None, f"m{o}", 0, o, o) for o in range(0, 60, 2)])
    assert [r.offset for r in replay(sparse, 0, 15, 10).collect()] == list(range(16, 36, 2))
    short = log(spark, [(None, "m", 0, o, o) for o in range(18)])
    assert [r.offset for r in replay(short, 0, 15, 10).collect()] == [15, 16, 17]


def test_round_trip_in_two_appends(spark):
    records = log(spark, [("k", "a", 0, 1, 1), (None, None, 1, 2, 2), ("k", "", 0, 3, 3)])
    path = os.path.join(_folder(), "log")
    write_log(records.where("offset < 2"), path)
    write_log(records.where("offset >= 2"), path)
    back = read_written_log(spark, path, RECORD_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[4]) == sorted(map(tuple, records.collect()),
                                                                             key=lambda r: r[4])


def test_keyed_log_keeps_keys_together(spark):
    records = log(spark, [(f"u{i % 7}", "v", i % 3, i, i) for i in range(100)])
    path = os.path.join(_folder(), "keyed")
    write_keyed_log(records.drop("partition"), path, 4, key="key")
    back = spark.read.parquet(path)
    per_key = back.groupBy("key").agg(F.countDistinct("partition").alias("n")).collect()
    assert all(r.n == 1 for r in per_key) and back.count() == 100


def test_delivery_report(spark):
    a = log(spark, [("k", "v", 0, 5, 10), ("k", "v", 0, 9, 3), ("k", "v", 0, 9, 3)], topic="a")
    b = log(spark, [(None, "v", 2, 1, 1)], topic="b")
    rows = {(r.topic, r.partition): (r.records, r.min_offset, r.max_offset, r.first_time, r.last_time)
            for r in delivery_report([a, b]).collect()}
    assert rows == {("a", 0): (2, 5, 9, at(3), at(10)), ("b", 2): (1, 1, 1, at(1), at(1))}


def test_positions_and_lag(spark):
    commits = spark.createDataFrame(
        [("g", "t", 0, 3, at(1)), ("g", "t", 0, 8, at(2)), ("g", "t", 0, 5, at(3)),  # a rewind wins
         ("g", "t", 1, 4, at(1)), ("g", "t", 1, None, at(2)),                      # deleted position
         ("g", "t", 2, 50, at(1)), ("g", "other", 0, 1, at(1))],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp")
    positions = positions_of(commits)
    assert sorted(map(tuple, positions.collect())) == [("g", "other", 0, 1), ("g", "t", 0, 5), ("g", "t", 2, 50)]
    records = log(spark, [(None, "v", 0, o, o) for o in (1, 4, 5, 7, 9)] + [(None, "v", 2, 10, 1)])
    lag = {(r.topic, r.partition): (r.committed_offset, r.end_offset, r.lag)
           for r in lag_of(positions, records.select("topic", "partition", "offset")).collect()}
    assert lag == {("t", 0): (5, 10, 3), ("t", 2): (50, 11, 0)}


def test_start_positions_are_saved_and_reused(spark):
    from keyflow.plans.consumers import start_positions, tail_after
    records = log(spark, [(None, "v", 0, o, o) for o in range(10)] + [(None, "v", 1, o, o) for o in range(5)])
    saved = os.path.join(_folder(), "start")
    first = spark.createDataFrame([(0, 6)], "partition int, committed_offset long")
    starts = start_positions(first, records, saved)
    assert sorted(map(tuple, starts.collect())) == [(0, 6), (1, 5)]   # no position: start at the end
    assert sorted(r.offset for r in tail_after(records, starts).collect()) == [6, 7, 8, 9]
    later = spark.createDataFrame([(0, 9)], "partition int, committed_offset long")
    records = records.union(log(spark, [(None, "v", 1, 5, 5), (None, "v", 2, 0, 6)]))
    # partition 0 has moved on; partition 1 starts where it ended at first, though it has grown
    again = start_positions(later, records, saved)
    assert sorted(map(tuple, again.collect())) == [(0, 9), (1, 5)]
    # partition 2 was created since, so all of it is new
    assert sorted((r.partition, r.offset) for r in tail_after(records, again).collect()) == [(0, 9), (1, 5), (2, 0)]


def test_keyed_log_splits_a_hot_key_over_files(spark):
    import glob
    rows = [("hot" if i % 3 else f"u{i % 5}", "v", 0, i, i) for i in range(300)]
    path = os.path.join(_folder(), "keyed-hot")
    write_keyed_log(log(spark, rows).drop("partition").withColumnRenamed("offset", "source_offset"),
                    path, 4, key="key", order=[F.col("source_offset")])
    back = spark.read.parquet(path)
    hot_parts = back.where("key = 'hot'").select("partition").distinct().collect()
    assert len(hot_parts) == 1 and back.count() == 300
    hot_files = glob.glob(os.path.join(path, f"partition={hot_parts[0][0]}", "*.parquet"))
    assert len(hot_files) > 1


def test_batch_looks_up_a_small_part_of_the_index(spark):
    from keyflow.operators.index import id_ranges
    ids = spark.range(2000).selectExpr("concat('t_', id % 4, '_', id) AS doc_id")
    batch = ids.where("doc_id IN ('t_0_96', 't_0_104', 't_3_1999')")
    assert {r.doc_id for r in ids.where(id_ranges(batch)).collect()} == {"t_0_96", "t_0_104", "t_3_1999"}
    assert id_ranges(batch.limit(0)) is None
