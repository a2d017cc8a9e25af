"""Each query whose result plain SQL can state, compared with its reference
SQL run by DuckDB over the same tables."""

import pytest

from comparing import data_dir, diff, duck_rows, spark_rows
from keyflow.plans import colors, consumers, ledger, messages, posts, purchases, words

PAIRS = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.line_tokens, words.LINE_TOKENS_SQL),
    (words.word_count_history, words.WORD_COUNT_HISTORY_SQL),
    (colors.favourite_color_counts, colors.FAVOURITE_COLOR_COUNTS_SQL),
    (colors.valid_votes, colors.VALID_VOTES_SQL),
    (colors.current_vote_per_user, colors.CURRENT_VOTE_PER_USER_SQL),
    (colors.color_count_history, colors.COLOR_COUNT_HISTORY_SQL),
    (colors.log_records, colors.LOG_RECORDS_SQL),
    (ledger.creditor_balances, ledger.CREDITOR_BALANCES_SQL),
    (ledger.creditor_last_time, ledger.CREDITOR_LAST_TIME_SQL),
    (ledger.bank_balance_job, ledger.BANK_BALANCE_JOB_SQL),
    (ledger.decode_transactions, ledger.DECODE_TRANSACTIONS_SQL),
    (ledger.transaction_rejects, ledger.TRANSACTION_REJECTS_SQL),
    (ledger.balance_history, ledger.BALANCE_HISTORY_SQL),
    (ledger.balances_as_of_time, ledger.BALANCES_AS_OF_TIME_SQL),
    (ledger.balances_int32, ledger.BALANCES_INT32_SQL),
    (ledger.balance_wire_decoding, ledger.BALANCE_WIRE_DECODING_SQL),
    (ledger.payload_time_format, ledger.PAYLOAD_TIME_FORMAT_SQL),
    (purchases.purchase_enrichment_left_asof, purchases.PURCHASE_ENRICHMENT_LEFT_ASOF_SQL),
    (purchases.purchase_enrichment_inner_asof, purchases.PURCHASE_ENRICHMENT_INNER_ASOF_SQL),
    (purchases.purchase_enrichment_left_snapshot, purchases.PURCHASE_ENRICHMENT_LEFT_SNAPSHOT_SQL),
    (purchases.purchase_enrichment_inner_snapshot, purchases.PURCHASE_ENRICHMENT_INNER_SNAPSHOT_SQL),
    (purchases.purchase_enrichment, purchases.PURCHASE_ENRICHMENT_SQL),
    (purchases.purchases_per_city_asof, purchases.PURCHASES_PER_CITY_ASOF_SQL),
    (purchases.purchases_per_user, purchases.PURCHASES_PER_USER_SQL),
    (purchases.latest_city_per_user, purchases.LATEST_CITY_PER_USER_SQL),
    (purchases.compacted_profile_log, purchases.COMPACTED_PROFILE_LOG_SQL),
    (posts.important_posts, posts.IMPORTANT_POSTS_SQL),
    (posts.post_rejects, posts.POST_REJECTS_SQL),
    (posts.tracked_posts, posts.TRACKED_POSTS_SQL),
    (posts.post_follower_counts, posts.POST_FOLLOWER_COUNTS_SQL),
    (posts.record_document_ids, posts.RECORD_DOCUMENT_IDS_SQL),
    (posts.tracked_term_counts, posts.TRACKED_TERM_COUNTS_SQL),
    (messages.message_count, messages.MESSAGE_COUNT_SQL),
    (messages.last_transfer, messages.LAST_TRANSFER_SQL),
    (messages.decode_transfers, messages.DECODE_TRANSFERS_SQL),
    (messages.transfer_rejects, messages.TRANSFER_REJECTS_SQL),
    (messages.bounded_replay, messages.BOUNDED_REPLAY_SQL),
    (messages.log_round_trip, messages.LOG_ROUND_TRIP_SQL),
    (consumers.consumer_positions, consumers.CONSUMER_POSITIONS_SQL),
    (consumers.consumer_lag, consumers.CONSUMER_LAG_SQL),
    (consumers.delivery_report, consumers.DELIVERY_REPORT_SQL),
    (consumers.consumer_lag_history, consumers.CONSUMER_LAG_HISTORY_SQL),
    (messages.account_transfer_totals, messages.ACCOUNT_TRANSFER_TOTALS_SQL),
    (purchases.profile_city_periods, purchases.PROFILE_CITY_PERIODS_SQL),
    (posts.indexed_post_search, posts.INDEXED_POST_SEARCH_SQL),
    (ledger.creditor_daily_statements, ledger.CREDITOR_DAILY_STATEMENTS_SQL),
    (posts.index_reconciliation, posts.INDEX_RECONCILIATION_SQL),
    (messages.resumed_message_count, messages.MESSAGE_COUNT_SQL),
    (consumers.log_tail_after_commit, consumers.LOG_TAIL_AFTER_COMMIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_reference_sql(spark, query, sql, scale):
    folder = data_dir(scale)
    assert diff(spark_rows(query(spark, folder)), duck_rows(folder, sql)) == ""
