import json

from pyspark.sql import functions as F

from keyflow.plans.ledger import balances_of, creditor_state, decoded
from keyflow.functions.numbers import wrap_int32
from records import log


def _tx(creditor=None, amount=None, iso=None):
    d = {}
    if creditor is not None:
        d["creditor"] = creditor
    if amount is not None:
        d["amount"] = amount
    if iso is not None:
        d["isoTime"] = iso
    return json.dumps(d)


# Arrival order is the seconds column; payload times are not compared.
LEDGER = [
    (None, _tx("a", 100, "2024-01-02T10:00:00"), 0, 0, 0),
    (None, _tx("a", 50, "2024-01-01T09:00:00"), 0, 1, 1),
    (None, _tx("b", None, "2024-01-03T00:00:00"), 0, 2, 2),
    (None, _tx("a", -20), 0, 3, 3),
    (None, _tx("c", 2147483647, "2024-01-04T00:00:00"), 0, 4, 4),
    (None, _tx("c", 1, "2024-01-05T00:00:00"), 0, 5, 5),
    (None, _tx(None, 5, "2024-01-06T00:00:00"), 0, 6, 6),
    (None, _tx("c", 1, "2024-01-05T00:00:00"), 0, 5, 5),
    ("ignored", '{"creditor": "a", "amount": 7.0}', 0, 7, 7),
]


def test_balances_and_last_times(spark):
    tx = decoded(log(spark, LEDGER))
    state = {r.creditor: (r.balance, r.last_time) for r in creditor_state(tx).collect()}
    assert state == {"a": (130, None), "b": (None, "2024-01-03T00:00:00"),
                     "c": (2147483648, "2024-01-05T00:00:00")}
    assert {r.creditor: r.balance for r in balances_of(tx).collect()} == {"a": 130, "c": 2147483648}


def test_int32_balances_wrap(spark):
    tx = decoded(log(spark, LEDGER)).where("NOT bad AND amount IS NOT NULL AND creditor IS NOT NULL")
    got = {r.creditor: r.b for r in tx.groupBy("creditor").agg(
        wrap_int32(F.sum(wrap_int32(F.col("amount")).cast("decimal(38,0)"))).alias("b")).collect()}
    assert got == {"a": 130, "c": -2147483648}
