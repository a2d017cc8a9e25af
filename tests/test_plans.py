"""Plan checks for the batch jobs: no Python in the plan, and no operator that
pulls a whole table into one partition except final merges of global
statistics and top-k."""

import contextlib
import io

import pytest

from comparing import data_dir
from keyflow.plans import colors, consumers, ledger, messages, posts, purchases, words

BATCH_QUERIES = [
    words.word_count, words.line_tokens, words.word_count_history, words.heavy_hitter_words,
    colors.favourite_color_counts, colors.valid_votes, colors.current_vote_per_user,
    colors.color_count_history, colors.distinct_voters_approx, colors.keyed_log_write,
    colors.log_records, ledger.creditor_balances, ledger.creditor_last_time, ledger.bank_balance_job,
    ledger.decode_transactions, ledger.transaction_rejects, ledger.encode_transactions,
    ledger.balance_history, ledger.balances_as_of_time, ledger.balances_int32,
    ledger.balance_wire_encoding, ledger.balance_wire_decoding, ledger.payload_time_format,
    purchases.purchase_enrichment_left_asof, purchases.purchase_enrichment_inner_asof,
    purchases.purchase_enrichment_left_snapshot, purchases.purchase_enrichment_inner_snapshot,
    purchases.purchase_enrichment, purchases.purchases_per_city_asof, purchases.purchases_per_user,
    purchases.latest_city_per_user, purchases.compacted_profile_log, posts.important_posts,
    posts.post_rejects, posts.tracked_posts, posts.post_follower_counts, posts.record_document_ids,
    posts.tracked_term_counts, posts.post_indexing, messages.message_count, messages.last_transfer,
    messages.decode_transfers, messages.transfer_rejects, messages.bounded_replay,
    messages.log_round_trip, consumers.consumer_positions, consumers.consumer_lag,
    consumers.delivery_report, consumers.log_tail_after_commit,
]

# one-row statistics merge their partial aggregates in one partition
SINGLE_PARTITION_ALLOWED = {"message_count", "last_transfer"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_plan_shape(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if query.__name__ not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    replay_plan = _plan(messages.bounded_replay(spark, folder))
    assert "EqualTo(partition,0)" in replay_plan and "GreaterThanOrEqual(offset,15)" in replay_plan
    as_of_plan = _plan(ledger.balances_as_of_time(spark, folder))
    assert "LessThan(timestamp," in as_of_plan
    scan = [line for line in as_of_plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("key:" not in line for line in scan)


def test_chunked_scan_plan(spark):
    from pyspark.sql import functions as F

    from keyflow.operators.scans import running_sum
    from records import log
    rows = [("hot" if i % 2 else f"k{i % 13}", "1", i % 3, i, i) for i in range(600)]
    df = running_sum(log(spark, rows), ["key"], [F.col("timestamp"), F.col("offset")],
                     F.lit(1), "run", chunks=5)
    plan = _plan(df)
    # what chunks take over is broadcast; the window is keyed by (key, chunk)
    assert plan.count("BroadcastExchange") >= 1
    assert "hashpartitioning(key#" in plan and "_chunk#" in plan
    assert "SinglePartition" not in plan
