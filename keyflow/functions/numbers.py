"""Integer and time columns: 32-bit wrap-around, wire encoding, payload time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def wrap_int32(x: Column) -> Column:
    """A 64-bit integer reduced modulo 2^32 into the signed 32-bit range, as
    32-bit addition does silently on overflow."""
    return (F.pmod(x.cast("decimal(38,0)") + F.lit(_TWO_31), F.lit(_TWO_32))
            - F.lit(_TWO_31)).cast("int")


def to_wire64(x: Column) -> Column:
    """Big-endian 8-byte two's complement of a 64-bit integer."""
    return F.unhex(F.lpad(F.hex(x.cast("bigint")), 16, "0"))


def to_wire32(x: Column) -> Column:
    """Big-endian 4-byte two's complement of a 32-bit integer."""
    return F.unhex(F.substring(F.lpad(F.hex(x.cast("int").cast("bigint")), 16, "0"), 9, 8))


def from_wire64(b: Column) -> Column:
    """Signed 64-bit integer from big-endian 8 bytes."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")


def from_wire32(b: Column) -> Column:
    """Signed 32-bit integer from big-endian 4 bytes."""
    return wrap_int32(F.conv(F.hex(b), 16, 10).cast("bigint"))


def utf8(b: Column) -> Column:
    """Text of UTF-8 bytes."""
    return F.decode(b, "UTF-8")


def utf8_bytes(s: Column) -> Column:
    """UTF-8 bytes of a text."""
    return F.encode(s, "UTF-8")


def payload_time(ts: Column, shift_hours: int = 5) -> Column:
    """Record time (an instant) as transaction payloads write it: the UTC time
    ``shift_hours`` back, as ISO local time without zone, the fraction only when
    non-zero and without trailing zeros. Independent of the session time zone."""
    # counted from the epoch without a time zone, so no clock change can shift it
    local = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz")) \
        - F.make_interval(hours=F.lit(shift_hours))
    return F.replace(local.cast("string"), F.lit(" "), F.lit("T"))
