"""Builders of small logs for tests."""

from __future__ import annotations

import datetime as dt

from keyflow.sources.logs import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def log(spark, rows, topic="t"):
    """rows: (key, value, partition, offset, seconds) tuples."""
    data = [(k, v, topic, p, o, at(s)) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)
