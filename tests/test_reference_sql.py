"""Each report against its independent SQL statement, run by DuckDB on the same tables."""

import os

import pytest

import compare
from ledgerline.queries import batch, jobs
from ledgerline.queries import reference_sql as R

BATCH = {
    "current_transactions_query": R.CURRENT_TRANSACTIONS_SQL,
    "merged_transactions_query": R.MERGED_TRANSACTIONS_SQL,
    "decode_messages": R.DECODED_MESSAGES_SQL,
    "in_month": R.MONTH_TRANSACTIONS_SQL,
    "on_day": R.DAY_TRANSACTIONS_SQL,
    "in_lookback": R.LOOKBACK_TRANSACTIONS_SQL,
    "in_previous_month": R.PREVIOUS_MONTH_TRANSACTIONS_SQL,
    "active_customers": R.ACTIVE_CUSTOMERS_SQL,
    "lookback_customers": R.LOOKBACK_CUSTOMERS_SQL,
    "recurrent_customers": R.RECURRENT_CUSTOMERS_SQL,
    "recurrent_customers_strict": R.STRICT_RECURRENT_CUSTOMERS_SQL,
    "customer_sets": R.CUSTOMER_SETS_SQL,
    "active_count": R.ACTIVE_COUNT_SQL,
    "recurrent_count": R.RECURRENT_COUNT_SQL,
    "recurrent_ratio": R.RECURRENT_RATIO_SQL,
    "customer_counts": R.CUSTOMER_COUNTS_SQL,
    "active_businesses": R.ACTIVE_BUSINESSES_SQL,
    "sample_businesses": R.SAMPLE_BUSINESSES_SQL,
    "ratio_series": R.RATIO_SERIES_SQL,
    "ratio_series_strict": R.STRICT_RATIO_SERIES_SQL,
    "live_ratio": R.LIVE_RATIO_SQL,
    "business_series": R.LARGEST_BUSINESS_MERGED_SERIES_SQL,
    "history_with_live": R.HISTORY_WITH_LIVE_SQL,
    "ratio_report": R.RATIO_REPORT_SQL,
    "reopened_months": R.REOPENED_MONTHS_SQL,
    "ratios_for_businesses": R.RATIOS_FOR_REQUESTED_BUSINESSES_SQL,
    "series_requests": R.SERIES_REQUEST_ANSWERS_SQL,
    "lookup_requests": R.LOOKUP_REQUEST_ANSWERS_SQL,
    "lookup_transactions": R.FIRST_LOOKUP_TRANSACTIONS_SQL,
    "transactions_by_instrument_pairs": R.REQUESTED_PAIR_TRANSACTIONS_SQL,
    "merge_active": R.GROWN_ACTIVE_SET_SQL,
    "merge_recurrent": R.GROWN_RECURRENT_SET_SQL,
    "late_arrivals": R.LATE_ARRIVALS_SQL,
    "conflicting_ids": R.CONFLICTING_IDS_SQL,
    "consumed_offsets": R.CONSUMED_OFFSETS_SQL,
    "read_lookback_seed": R.LOOKBACK_SEED_PAIRS_SQL,
    "seed_drift": R.SEED_DRIFT_SQL,
    "feed_quality_summary": R.FEED_QUALITY_SUMMARY_SQL,
    "business_size_profile": R.BUSINESS_SIZE_PROFILE_SQL,
    "partial_lookback_months": R.PARTIAL_LOOKBACK_MONTHS_SQL,
    "daily_ratio_progress": R.DAILY_RATIO_PROGRESS_SQL,
    "ratio_series_by_business_range": R.REQUESTED_SERIES_OF_A_YEAR_SQL,
    "cohort_retention": R.COHORT_RETENTION_SQL,
    "recurrent_sales": R.RECURRENT_SALES_SQL,
    "customer_movement": R.CUSTOMER_MOVEMENT_SQL,
    "published_ratios": R.PUBLISHED_RATIOS_SQL,
}
JOBS = {
    "load_history": R.CURRENT_TRANSACTIONS_SQL,
    "write_partitioned": R.MONTH_PARTITION_SIZES_SQL,
    "upsert_transactions": R.FILE_UPSERTED_TRANSACTIONS_SQL,
    "compact_transactions": R.COMPACTED_MONTHS_SQL,
    "compaction_status": R.PENDING_LOG_SQL,
    "add_members": R.APPENDED_MEMBERS_SQL,
    "replace_members": R.REPLACED_ACTIVE_SET_SQL,
    "upsert_ratio_history": R.CLOSED_MONTH_RATIOS_SQL,
    "read_ratio_history": R.LARGEST_BUSINESS_HISTORY_SQL,
    "backfill_ratio_history": R.BACKFILLED_RATIO_HISTORY_SQL,
    "close_month": R.CLOSED_MONTH_RATIOS_SQL,
    "bootstrap_state": R.BOOTSTRAP_SETS_SQL,
    "daily_update": R.DAILY_UPDATED_SETS_SQL,
    "monthly_rollover": R.ROLLOVER_SETS_SQL,
    "lookup_stored_transactions": R.STORED_LOOKUP_SQL,
    "nightly_cycle": R.NIGHTLY_REPORTS_SQL,
    "transaction_changes": R.TRANSACTION_CHANGES_SQL,
    "ratio_by_period": R.RATIO_BY_PERIOD_SQL,
}


def data_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs


@pytest.fixture(scope="module", params=data_dirs())
def tables_dir(request):
    return request.param


@pytest.fixture(scope="module")
def con(tables_dir):
    return compare.duck(tables_dir)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_report(spark, tables_dir, con, name):
    assert compare.diff(getattr(batch, name)(spark, tables_dir), con, BATCH[name]) == ""


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job(spark, tables_dir, con, name):
    assert compare.diff(getattr(jobs, name)(spark, tables_dir), con, JOBS[name]) == ""
