"""Payload values and arrivals at the edge of what the jobs accept. All records are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keyflow.functions.numbers import payload_time
from keyflow.functions.payloads import decode_transactions, parsed, truncated_number
from keyflow.sources.logs import RECORD_SCHEMA
from keyflow.operators.outputs import published
from keyflow.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 12)


def record(key, value, topic, offset, minutes=0):
    return key, value, topic, 0, offset, T0 + dt.timedelta(minutes=minutes)


def land(spark, folder, rows, days_old=0):
    """One more file in the landing folder, dated ``days_old`` days back."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        stat = os.stat(f"{folder}/{name}")
        os.utime(f"{folder}/{name}", (stat.st_mtime - 86400 * days_old,) * 2)


@pytest.mark.parametrize("text, valid", [('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1} trailing', False),
                                         ('{"a": 1} {"a": 2}', False), ("", False), ("{", False)])
def test_text_after_json_is_invalid(spark, text, valid):
    assert (parsed(spark.range(1).select(F.lit(text).alias("t")), "t", "v").first()["v"] is not None) is valid


def test_amount_with_line_feed_is_no_number(spark):
    rows = [record(None, '{"creditor": "a", "amount": "12\\n", "isoTime": "2026-03-02T07:00:00"}', "t", 1)]
    assert decode_transactions(spark.createDataFrame(rows, RECORD_SCHEMA)).first()["bad"]


@pytest.mark.parametrize("text, number", [("10000.9999999999", 10000), ("-7.99999999999", -7), ("12", 12), ("many", None)])
def test_long_fraction_is_cut_off(spark, text, number):
    assert spark.range(1).select(truncated_number(F.lit(text))).first()[0] == number


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_payload_time_ignores_clock_changes(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.range(1).select(F.timestamp_micros(F.lit(1772955000_500_000)).alias("t"))  # 07:30:00.5 UTC
        assert times.select(payload_time(F.col("t"))).first()[0] == "2026-03-08T02:30:00.5"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_count_starts_at_zero(spark, tmp_path):
    assert jobs.current_statistic(spark, str(tmp_path / "none"), ["n"], start=0).first()["n"] == 0


def test_old_file_and_late_purchase_are_kept(spark, tmp_path):
    landing, out, state = (str(tmp_path / n) for n in ("in", "out", "state"))

    def run():
        query = jobs.start_purchase_enrichment(jobs.read_log_stream(spark, landing), out, state, "profiles", available_now=True)
        query.awaitTermination()

    land(spark, landing, [record("u", "Lyon", "profiles", 1, 10), record("u", "1", "buys", 1, 11)])
    run()
    late = record("u", "2", "buys", 2, 5)
    land(spark, landing, [late, late, record("u", "Old", "profiles", 2, 3)], days_old=30)
    run()
    land(spark, landing, [record("u", "3", "buys", 3, 20), record("u", "1", "buys", 1, 11)])
    run()
    values = sorted(r["value"] for r in published(spark, out).read("left").collect())
    assert values == ["1 -> Lyon", "2 -> Old", "3 -> Lyon"]
