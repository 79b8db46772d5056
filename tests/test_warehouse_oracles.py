"""Each warehouse job against its reference SQL, at sf0.01."""

from __future__ import annotations

import pytest

from orchard.warehouse import checks, orders, payflows, reviews, snapshots, streams, transforms
from tests.oracle import assert_same_rows

CASES = [
    (orders.daily_row_counts, orders.ROWS_PER_DAY_SQL),
    (orders.export_orders_daily, orders.ORDERS_DAILY_ROWS_SQL),
    (orders.read_daily_slice, orders.DAY_SLICE_SQL),
    (orders.null_time_quarantine, orders.NULL_CREATED_SQL),
    (orders.export_by_pay_text, orders.ORDERS_BY_PAY_TEXT_SQL),
    (orders.malformed_time_quarantine, orders.MALFORMED_PAY_TIME_SQL),
    (orders.export_by_pay_day, orders.ORDERS_BY_PAY_DAY_SQL),
    (orders.export_daily_two_columns, orders.TWO_COLUMN_DAYS_SQL),
    (orders.export_daily_first_owner, orders.FIRST_OWNER_DAYS_SQL),
    (orders.incremental_day_export, orders.MODIFIED_ON_DAY_SQL),
    (orders.backfill_orders_in_batches, orders.BATCHED_DAYS_SQL),
    (transforms.project_profiles, transforms.PROFILES_PROJECTED_SQL),
    (transforms.widen_profiles, transforms.PROFILES_WIDENED_SQL),
    (transforms.cast_pay_time, transforms.PAY_TIME_AS_TIMESTAMP_SQL),
    (transforms.created_in_week, transforms.CREATED_IN_WEEK_SQL),
    (transforms.created_or_modified, transforms.CREATED_OR_MODIFIED_SQL),
    (transforms.pay_day_codes_in_week, transforms.PAY_DAY_CODES_SQL),
    (transforms.delivered_and_kept, transforms.DELIVERED_AND_KEPT_SQL),
    (transforms.days_any, transforms.DAYS_ANY_SQL),
    (transforms.days_first, transforms.DAYS_FIRST_SQL),
    (orders.export_enriched_orders, orders.ENRICHED_ORDERS_SQL),
    (payflows.reconcile_order_payments, payflows.ORDER_PAYMENTS_SQL),
    (payflows.union_pay_flows, payflows.PAY_FLOWS_UNION_SQL),
    (payflows.export_pay_flow_shards, payflows.PAY_FLOWS_IN_WINDOW_SQL),
    (payflows.export_pay_flow_shards_bare, payflows.PAY_FLOWS_IN_WINDOW_SQL),
    (payflows.shard_day_counts, payflows.ROWS_PER_SHARD_DAY_SQL),
    (payflows.export_shards_tolerant, payflows.TOLERANT_REPORT_SQL),
    (payflows.pay_flow_cross_shard_duplicates, payflows.CROSS_SHARD_FLOWS_SQL),
    (snapshots.snapshot_warehouse, snapshots.SNAPSHOT_REPORT_SQL),
    (snapshots.snapshot_orders_readback, snapshots.ORDERS_SNAPSHOT_SQL),
    (reviews.review_word_count, reviews.REVIEW_WORD_COUNT_SQL),
    (reviews.review_tokens, reviews.REVIEW_TOKENS_SQL),
    (reviews.review_word_count_text, reviews.REVIEW_WORD_COUNT_LINES_SQL),
    (reviews.review_top_words, reviews.REVIEW_TOP_WORDS_SQL),
    (reviews.review_totals, reviews.REVIEW_TOTALS_SQL),
    (reviews.review_word_count_per_file, reviews.REVIEW_WORD_COUNT_PER_FILE_SQL),
    (checks.duplicate_orders, checks.DUPLICATE_ORDERS_SQL),
    (checks.late_orders, checks.LATE_ORDERS_SQL),
    (checks.pending_days, checks.PENDING_DAYS_SQL),
    (checks.orders_not_yet_exported, checks.ORDERS_NOT_YET_EXPORTED_SQL),
    (streams.stream_orders_daily, streams.STREAMED_ORDERS_SQL),
    (streams.stream_pay_flows, payflows.PAY_FLOWS_IN_WINDOW_SQL),
    (streams.stream_review_word_count, reviews.REVIEW_WORD_COUNT_SQL),
    (streams.stream_orders_per_day, streams.STREAMED_ROWS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
