from decimal import Decimal

from pyspark.sql import functions as F

from keyflow.functions.payloads import (decode_posts, decode_transactions, decode_transfers,
                                        transaction_json)

# Ledger payloads, with the expected (creditor, amount, iso_time, bad). Some are
# deliberately malformed for the test.
LEDGER_CASES = [
    ('{"creditor":"a","amount":74,"isoTime":"2024-01-01T00:00:00"}', ("a", 74, "2024-01-01T00:00:00", False)),
    ('{"amount":"74","creditor":"a"}', ("a", 74, None, False)),
    ('{"creditor":"a","amount":"-12"}', ("a", -12, None, False)),
    ('{"creditor":"a","amount":74.0}', (None, None, None, True)),
    ('{"creditor":"a","amount":"12.0"}', (None, None, None, True)),
    ('{"creditor":"a","amount":" 7"}', (None, None, None, True)),
    ('{"creditor":"a","amount":9223372036854775807}', ("a", 9223372036854775807, None, False)),
    ('{"creditor":"a","amount":9223372036854775808}', (None, None, None, True)),
    ('{"creditor":"a","amount":4294967296000}', ("a", 4294967296000, None, False)),
    ('{"creditor":null,"amount":5}', (None, 5, None, False)),
    ('{"amount":5,"isoTime":null}', (None, 5, None, False)),
    ('{"creditor":5,"amount":5}', (None, None, None, True)),
    ('{"creditor":"a","isoTime":7}', (None, None, None, True)),
    ('{"creditor":"a","amount":true}', (None, None, None, True)),
    ('{"creditor":"Zoe\\u0308","memo":"x","amount":1}', ("Zoe\u0308", 1, None, False)),
    ('[1]', (None, None, None, True)),
    ('{"creditor": "a", "amount": 4', (None, None, None, True)),
    ('"text"', (None, None, None, True)),
    ('{"creditor":"a","amount":5},{"x":1}', (None, None, None, True)),
    ('{"creditor":"a","amount":5}] trailing', (None, None, None, True)),
    ('{"creditor":"a","amount":5}, "b": 1', (None, None, None, True)),
    ('{"creditor":"a","amount":5},', (None, None, None, True)),
    (' {"creditor":"a","amount":5} \n', ("a", 5, None, False)),
    ('', (None, None, None, True)),
    (None, (None, None, None, True)),
]


def test_decode_transactions(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LEDGER_CASES)], "i int, value string")
    rows = decode_transactions(df).orderBy("i").collect()
    for (value, want), r in zip(LEDGER_CASES, rows):
        assert (r.creditor, r.amount, r.iso_time, r.bad) == want, value


def test_transaction_json_round_trip(spark):
    df = spark.createDataFrame([("a", 5, "t"), ("b", None, None), (None, -3, "u")],
                               "creditor string, amount long, iso_time string")
    enc = df.select(transaction_json(F.col("creditor"), F.col("amount"), F.col("iso_time")).alias("value"))
    assert [r.value for r in enc.collect()] == [
        '{"creditor":"a","amount":5,"isoTime":"t"}', '{"creditor":"b"}', '{"amount":-3,"isoTime":"u"}']
    back = decode_transactions(enc).select("creditor", "amount", "iso_time").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


# Post payloads with the expected (followers, bad, text); some deliberately malformed.
POST_CASES = [
    ('{"user":{"followers_count":10001},"text":"hi"}', (10001, False, "hi")),
    ('{"user":{"followers_count":10000}}', (10000, False, None)),
    ('{"user":{"followers_count":"20000"}}', (20000, False, None)),
    ('{"user":{"followers_count":10000.9}}', (10000, False, None)),
    ('{"user":{"followers_count":"10000.9"}}', (10000, False, None)),
    ('{"user":{"followers_count":"1.00009999999999e4"}}', (10000, False, None)),
    ('{"user":{"followers_count":"-19999.99999999999999999999"}}', (-19999, False, None)),
    ('{"user":{"followers_count":"9007199254740993e0"}}', (9007199254740993, False, None)),
    ('{"user":{"followers_count":"0.000123E7"}}', (1230, False, None)),
    ('{"user":{"followers_count":"12e-3"}}', (0, False, None)),
    ('{"user":{"followers_count":"0e999"}}', (0, False, None)),
    ('{"user":{"followers_count":"-9223372036854775808"}}', (-9223372036854775808, False, None)),
    ('{"user":{"followers_count":"9223372036854775808"}}', (None, True, None)),
    ('{"user":{"followers_count":"1e30"}}', (None, True, None)),
    ('{"user":{"followers_count":"."}}', (None, True, None)),
    ('{"user":{"followers_count":3000000000}}', (3000000000, False, None)),
    ('{"user":{}}', (0, False, None)),
    ('{}', (0, False, None)),
    ('{"text":5}', (0, False, None)),
    ('{"user":null}', (None, True, None)),
    ('{"user":{"followers_count":null}}', (None, True, None)),
    ('{"user":{"followers_count":"many"}}', (None, True, None)),
    ('{"user":{"followers_count":true}}', (None, True, None)),
    ('{"user":[1]}', (None, True, None)),
    ('[1]', (None, True, None)),
    ('{"user":', (None, True, None)),
    (None, (None, True, None)),
]


def test_decode_posts(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(POST_CASES)], "i int, value string")
    rows = decode_posts(df).orderBy("i").collect()
    for (value, want), r in zip(POST_CASES, rows):
        assert (r.followers, r.bad, r.text) == want, value


# Transfer payloads with the expected (from, to, amount, bad); some deliberately malformed.
TRANSFER_CASES = [
    ('{"from":"A","to":"B","amount":9.99}', ("A", "B", Decimal("9.99"), False)),
    ('{"from":"A","to":"B","amount":4556.416648162718982333}',
     ("A", "B", Decimal("4556.416648162718982333"), False)),
    ('{"from":"A","to":null,"amount":"37627.81","note":"x"}', ("A", None, Decimal("37627.81"), False)),
    ('{"from":"A","to":"B"}', ("A", "B", None, False)),
    ('{"from":"A","to":"B","amount":-12345678901234567.89}',
     ("A", "B", Decimal("-12345678901234567.89"), False)),
    ('{"from":"A","to":"B","amount":10000000000000000000000000000000000000000}', (None, None, None, True)),
    ('{"from":"A","to":"B","amount":"lots"}', (None, None, None, True)),
    ('{"from":1,"to":"B","amount":1}', (None, None, None, True)),
    ('{"from":"A","to":"B","amount":1', (None, None, None, True)),
]


def test_decode_transfers(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TRANSFER_CASES)], "i int, value string")
    rows = decode_transfers(df).orderBy("i").collect()
    for (value, want), r in zip(TRANSFER_CASES, rows):
        got = (r.from_account, r.to_account, None if r.amount is None else r.amount.normalize(), r.bad)
        exp = (want[0], want[1], None if want[2] is None else want[2].normalize(), want[3])
        assert got == exp, value
