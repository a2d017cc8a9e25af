from decimal import Decimal

from keyflow.plans.messages import count_messages, decoded_transfers, last_good_transfer
from records import log


def test_message_count_empty_then_three_equal_messages(spark):
    empty = log(spark, [])
    assert [tuple(r) for r in count_messages(empty).collect()] == [(0,)]
    three = log(spark, [(None, "hi", 0, 1, 1), (None, "hi", 0, 2, 2), (None, "hi", 1, 2, 3),
                        (None, "hi", 0, 1, 1), (None, None, 0, 3, 4), ("id_1", "", 0, 4, 5)])
    assert [tuple(r) for r in count_messages(three).collect()] == [(4,)]


def test_last_transfer_none_then_last_to_arrive(spark):
    assert [tuple(r) for r in last_good_transfer(decoded_transfers(log(spark, []))).collect()] == [
        (None, None, None, None, None)]
    transfers = log(spark, [(None, '{"from":"A","to":"B","amount":9.99}', 0, 1, 1),
                            (None, '{"from":"C","to":"D","amount":1.10}', 1, 7, 2),
                            (None, '{"from":"E","to":"F","amount":"x"}', 0, 2, 3),
                            (None, None, 0, 3, 4)])
    row = last_good_transfer(decoded_transfers(transfers)).collect()[0]
    assert (row.from_account, row.to_account, row.amount.normalize(), row.partition, row.offset) == (
        "C", "D", Decimal("1.1"), 1, 7)
