"""Queries whose result is an estimate, checked against exact counts."""

from collections import Counter

import pyarrow.parquet as pq

from comparing import data_dir
from keyflow.plans import colors, words


def _distinct_records(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def test_distinct_voters_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {}
    for r in _distinct_records(f"{folder}/color_votes.parquet"):
        if r["key"] is not None and r["value"] in ("green", "red", "blue"):
            exact.setdefault(r["value"], set()).add(r["key"])
    got = {r.color: r.voters for r in colors.distinct_voters_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for color, users in exact.items():
        assert abs(got[color] - len(users)) <= 0.05 * len(users)


def test_heavy_hitters_error_bounds(spark):
    folder = data_dir("odd")
    counts = Counter()
    for r in _distinct_records(f"{folder}/text_lines.parquet"):
        v = r["value"]
        if v is None:
            continue
        toks = v.lower().split(" ")
        if v != "":
            while toks and toks[-1] == "":
                toks.pop()
        counts.update(toks)
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[99] if len(ranked) >= 100 else 0
    got = {r.word: r.est_count for r in words.heavy_hitter_words(spark, folder).collect()}
    assert len(got) <= 100
    for word, est in got.items():
        assert counts[word] <= est <= counts[word] + 0.001 * n
        assert counts[word] >= c100 - 0.002 * n
    for word, c in counts.items():
        if c > c100 + 0.002 * n:
            assert word in got
