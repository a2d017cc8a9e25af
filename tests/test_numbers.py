import datetime as dt

from pyspark.sql import functions as F

from keyflow.functions.numbers import (from_wire32, from_wire64, payload_time, to_wire32,
                                       to_wire64, wrap_int32)


def test_wire_examples(spark):
    df = spark.createDataFrame([(2,), (199,), (-2,), (2147483648,)], "x long")
    rows = df.select(F.hex(to_wire64(F.col("x"))), F.hex(to_wire32(wrap_int32(F.col("x"))))).collect()
    assert [tuple(r) for r in rows] == [
        ("0000000000000002", "00000002"), ("00000000000000C7", "000000C7"),
        ("FFFFFFFFFFFFFFFE", "FFFFFFFE"), ("0000000080000000", "80000000")]


def test_wire_round_trip(spark):
    values = [0, 1, -1, 2147483647, -2147483648, 9223372036854775807, -9223372036854775808, 123456789012]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    rows = df.select(from_wire64(to_wire64(F.col("x"))),
                     from_wire32(to_wire32(wrap_int32(F.col("x"))))).collect()
    for v, (b64, b32) in zip(values, rows):
        assert b64 == v
        assert b32 == ((v + 2**31) % 2**32) - 2**31


def test_wrap_int32(spark):
    df = spark.createDataFrame([(2147483648,), (-2147483649,), (4294967296 * 3 + 5,)], "x long")
    assert [r[0] for r in df.select(wrap_int32(F.col("x"))).collect()] == [-2147483648, 2147483647, 5]


def test_payload_time(spark):
    ts = [dt.datetime(2024, 1, 1, 3, 0, 0), dt.datetime(2024, 1, 1, 12, 0, 10, 120000),
          dt.datetime(2024, 1, 1, 12, 0, 10, 100000), dt.datetime(2024, 1, 1, 12, 0, 0, 1000)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = [r[0] for r in df.select(payload_time(F.col("ts"))).collect()]
    assert got == ["2023-12-31T22:00:00", "2024-01-01T07:00:10.12", "2024-01-01T07:00:10.1",
                   "2024-01-01T07:00:00.001"]
