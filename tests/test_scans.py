import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.operators.scans import (CHUNK, in_chunks, last_before, last_before_in_key_order, running_sum,
                                    with_frequent_keys)
from records import log


def _random_rows(seed, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 20)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        # many equal timestamps, so the tie-break columns matter
        rows.append((key, value, rnd.randint(0, 2), i, rnd.randint(0, 120)))
    return rows


@pytest.mark.parametrize("many_keys", [False, True])
def test_running_sum_matches_brute_force(spark, many_keys):
    rows = _random_rows(1)
    df = log(spark, [(k, None if v is None else str(v), p, o, s) for k, v, p, o, s in rows])
    df = df.withColumn("amount", F.col("value").cast("long"))
    got_rows = running_sum(df, ["key"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
                           F.coalesce(F.col("amount"), F.lit(0)), "run", chunks=5, many_keys=many_keys).collect()
    got = {r.offset: r.run for r in got_rows}
    totals = defaultdict(int)
    want = {}
    for k, v, p, o, s in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        totals[k] += v or 0
        want[o] = totals[k]
    assert got == want


def test_last_before_matches_brute_force(spark):
    rows = _random_rows(2)
    df = log(spark, [(k, None if v is None else str(v), p, o, s) for k, v, p, o, s in rows])
    # rows with an even offset are updates (their value may be a delete), odd ones probe
    item = F.when(F.col("offset") % 2 == 0, F.struct(F.col("value").alias("v")))
    for inclusive in (True, False):
        got_rows = last_before(df, ["key"], [F.col("timestamp"), F.col("partition"), F.col("offset")],
                               item, "seen", inclusive=inclusive, chunks=6).collect()
        got = {r.offset: (None if r.seen is None else (r.seen.v,)) for r in got_rows}
        cur, want = {}, {}
        for k, v, p, o, s in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
            if inclusive and o % 2 == 0:
                cur[k] = (None if v is None else str(v),)
            want[o] = cur.get(k)
            if not inclusive and o % 2 == 0:
                cur[k] = (None if v is None else str(v),)
        assert got == want


def test_key_order_offsets_within_partition_and_arrival_across(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = rnd.choice(["hot", "hot", "hot", "x", "y"])
        # "y" spans partitions; the others stay in one partition each
        part = rnd.randint(0, 2) if key == "y" else {"hot": 0, "x": 1}[key]
        rows.append((key, f"v{i}", part, i, rnd.randint(0, 1000)))
    df = log(spark, rows)
    got_rows = last_before_in_key_order(df, ["key"], F.struct(F.col("value").alias("v")), "prev",
                                        inclusive=False, chunks=4).collect()
    got = {r.offset: None if r.prev is None else r.prev.v for r in got_rows}
    want = {}
    for key in ("hot", "x", "y"):
        mine = [r for r in rows if r[0] == key]
        order = (lambda r: (r[4], r[2], r[3])) if key == "y" else (lambda r: (r[2], r[3]))
        prev = None
        for k, v, p, o, s in sorted(mine, key=order):
            want[o] = prev
            prev = v
    assert got == want


def test_frequent_key_spans_several_chunks(spark):
    rows = [("hot" if i % 2 else f"k{i % 13}", "v", i % 3, i, i) for i in range(600)]
    chunked = in_chunks(log(spark, rows), ["key"], [F.col("timestamp")], chunks=6)
    sizes = {r[CHUNK]: r["count"] for r in chunked.groupBy(CHUNK).count().collect()}
    assert len(sizes) == 6 and max(sizes.values()) < 200
    assert chunked.where("key = 'hot'").select(CHUNK).distinct().count() >= 3


def test_only_keys_above_the_share_of_a_task_are_frequent(spark):
    rows = [("hot" if i % 2 else f"k{i % 13}", "v", i % 3, i, i) for i in range(600)]
    kept, frequent = with_frequent_keys(log(spark, rows), ["key"], tasks=6)
    assert kept.count() == 600 and [r.key for r in frequent.collect()] == ["hot"]


@pytest.mark.parametrize("rows", [0, 600])
def test_rows_of_rare_keys_are_shuffled_once(spark, rows):
    df = log(spark, [(f"k{i % 97}", "v", i % 3, i, i) for i in range(rows)])
    run = running_sum(df, ["key"], [F.col("timestamp"), F.col("offset")], F.lit(1), "run", many_keys=True)
    assert run._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 1
    assert sorted(r.run for r in run.collect()) == sorted(i // 97 + 1 for i in range(rows))
