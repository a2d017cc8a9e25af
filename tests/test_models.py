"""Randomized checks of the keyed-table operators against small dictionary
models: latest value per key, regrouping with retraction, and the as-of
lookup. Inputs include null keys and values, copies of records, late
timestamps and keys that span partitions."""

import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators.joins import lookup_as_of
from keyflow.operators.tables import latest_by_key, regroup_count
from records import log

KEYS = ["a", "b", "c", "d", None]


def _random_log(seed, n=120, values=("x", "y", "z", None), spread_keys=("d",)):
    rnd = random.Random(seed)
    rows, next_offset = [], {0: 0, 1: 0, 2: 0}
    home = {"a": 0, "b": 1, "c": 1, "d": 2, None: 0}
    for _ in range(n):
        key = rnd.choice(KEYS)
        part = rnd.randint(0, 2) if key in spread_keys else home[key]
        off = next_offset[part]
        next_offset[part] += rnd.randint(1, 3)  # offsets may have gaps
        secs = off * 10 + part - (rnd.randint(0, 500) if rnd.random() < 0.1 else 0)  # late records
        rows.append((key, rnd.choice(values), part, off, secs))
    rows += rnd.sample(rows, 10)  # copies
    return rows


def _key_order(rows, key):
    mine = [r for r in rows if r[0] == key]
    multi = len({r[2] for r in mine}) > 1
    return sorted(set(mine), key=(lambda r: (r[4], r[2], r[3])) if multi else (lambda r: (r[2], r[3])))


@pytest.mark.parametrize("seed", range(4))
def test_latest_by_key_model(spark, seed):
    rows = _random_log(seed)
    got = {r.key: r.latest.value for r in
           latest_by_key(log(spark, rows), "key", ["value"]).collect()}
    want = {k: _key_order(rows, k)[-1][1] for k in KEYS if k is not None and _key_order(rows, k)}
    assert got == want


@pytest.mark.parametrize("seed", range(4))
def test_regroup_count_model(spark, seed):
    rows = _random_log(seed, values=("x", "y", "z"))
    got = {r.value: r.users for r in regroup_count(log(spark, rows), "key", "value", out="users").collect()}
    want = {}
    for k in KEYS:
        if k is None:
            continue
        ordered = _key_order(rows, k)
        for r in ordered:
            want.setdefault(r[1], 0)
        if ordered:
            want[ordered[-1][1]] += 1
    assert got == want


@pytest.mark.parametrize("seed", range(4))
def test_lookup_as_of_model(spark, seed):
    table = _random_log(seed, n=60)
    stream = [(k, f"p{i}", p, o, s) for i, (k, _, p, o, s) in enumerate(_random_log(seed + 100, n=60))]
    stream = list({(r[2], r[3]): r for r in stream}.values())
    found = lookup_as_of(log(spark, stream, topic="s").where(F.col("key").isNotNull()),
                         log(spark, table, topic="u"), "key", "value")
    got = {(r.partition, r.offset): (None if r.found is None else (r.found.value,)) for r in found.collect()}
    want = {}
    for k, v, p, o, s in stream:
        if k is None:
            continue
        before = [r for r in table if r[0] == k and (r[4], 0, r[2], r[3]) <= (s, 1, p, o)]
        last = max(before, key=lambda r: (r[4], r[2], r[3]), default=None)
        want[(p, o)] = None if last is None else (last[1],)
    assert got == want
