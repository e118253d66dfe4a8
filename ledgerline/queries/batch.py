"""Read-only reports, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``: ``payments`` (the
history log), ``payment_files`` and ``payment_messages`` (the raw feeds),
``lookback_pairs`` (the precomputed lookback seed) and ``access_requests``.

Two views of the transactions recur:

* current transactions: the history log resolved to one row per id;
* merged transactions: the same with every valid feed row applied, the table
  the live month reads.

The fixed report dates below describe the data set the reports were written
for: its history ends in 2025-12 and the feeds cover the live month 2026-01.
Every function takes them as keyword arguments, never from the clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import add_months, in_range
from ledgerline.operators import audit, customers, filters, published, ratios, requests
from ledgerline.operators.resolve import (
    TRANSACTION_COLUMNS,
    current_transactions,
    history_versions,
    merged_transactions,
    merged_versions,
    resolve,
    versions_like,
)
from ledgerline.sources import feeds, tables

REPORT_MONTH = dt.date(2025, 12, 1)
LIVE_MONTH = dt.date(2026, 1, 1)
AS_OF = dt.datetime(2026, 1, 20, tzinfo=dt.timezone.utc)
REPORT_DAY = dt.date(2025, 12, 31)
YEAR_CHANGE_MONTH = dt.date(2025, 1, 1)
SAMPLE_SIZE = 5


# ----------------------------------------------------------------- inputs


def ct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions from the history log."""
    return current_transactions(tables.read_payments(spark, data_dir))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of both feeds with their arrival times."""
    return feeds.feed_updates(
        tables.read_payment_files(spark, data_dir), tables.read_payment_messages(spark, data_dir)
    )


def mt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged transactions: history plus both feeds."""
    return merged_transactions(tables.read_payments(spark, data_dir), updates(spark, data_dir))


def ct_where(spark: SparkSession, data_dir: str, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current transactions that ``select`` keeps, resolving only ids with a version that it keeps."""
    versions = history_versions(tables.read_payments(spark, data_dir))
    return select(resolve(versions_like(versions, select(versions))).select(*TRANSACTION_COLUMNS))


def mt_where(spark: SparkSession, data_dir: str, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The merged transactions that ``select`` keeps, found in the same way."""
    versions = merged_versions(tables.read_payments(spark, data_dir), updates(spark, data_dir))
    return select(resolve(versions_like(versions, select(versions))).select(*TRANSACTION_COLUMNS))


def feed_pairs_in(spark: SparkSession, data_dir: str, month: dt.date) -> DataFrame:
    """Distinct (bu_id, pi_id) of valid feed rows dated in ``month``."""
    u = updates(spark, data_dir)
    return customers.pairs(u.where(in_range("t_date", month, add_months(month, 1))))


def largest_business(tx: DataFrame) -> DataFrame:
    """One-row frame: the business with the most rows, ties to the smallest id."""
    sizes = tx.groupBy("bu_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.orderBy(F.desc("n"), "bu_id").limit(1).select("bu_id")


# ----------------------------------------------------------- resolution


def current_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history log resolved to one current row per transaction id."""
    return ct(spark, data_dir)


def merged_transactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions after applying both raw feeds."""
    return mt(spark, data_dir)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records decoded into typed fields, with a validity flag."""
    return feeds.decode_messages(tables.read_payment_messages(spark, data_dir))


def reject_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record that does not parse into a complete transaction."""
    return feeds.reject_bad_lines(
        tables.read_payment_files(spark, data_dir), tables.read_payment_messages(spark, data_dir)
    )


# -------------------------------------------------------------- filters


def in_month(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return filters.in_month(ct(spark, data_dir), month)


def on_day(spark: SparkSession, data_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return ct_where(spark, data_dir, lambda tx: filters.on_day(tx, day))


def in_lookback(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return filters.in_lookback(ct(spark, data_dir), month)


def in_previous_month(spark: SparkSession, data_dir: str, month: dt.date = YEAR_CHANGE_MONTH) -> DataFrame:
    return filters.in_previous_month(ct(spark, data_dir), month)


# ------------------------------------------------------ access requests


def lookup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the pair named by the earliest lookup request."""
    req = tables.read_access_requests(spark, data_dir)
    return ct_where(spark, data_dir, lambda tx: requests.lookup_first_request(req, tx))


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pending lookup requests answered against merged transactions."""
    req = tables.read_access_requests(spark, data_dir)
    return requests.answer_lookups(req, mt_where(spark, data_dir, lambda tx: requests.transactions_for_pairs(req, tx)))


def transactions_by_instrument_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History transactions of every requested (business, instrument) pair, each once."""
    req = tables.read_access_requests(spark, data_dir)
    return ct_where(spark, data_dir, lambda tx: requests.transactions_for_pairs(req, tx))


def series_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pending series requests answered from the merged ratio series."""
    req = tables.read_access_requests(spark, data_dir)
    asked = requests.series_requests_of(req).select("bu_id").distinct()
    tx = mt_where(spark, data_dir, lambda tx: tx.join(asked, "bu_id", "left_semi"))
    return requests.answer_series(req, ratios.ratio_series(tx))


def ratio_series_of(spark: SparkSession, data_dir: str, businesses: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Merged ratio series of the given businesses from month ``first`` to ``last``, both included.

    ``businesses`` has ``bu_id``; repeats count once and unknown ids give no rows.
    Only the asked businesses' transactions are resolved and counted, over the
    months asked for and the twelve before them.
    """
    asked = businesses.select("bu_id").where(F.col("bu_id").isNotNull()).distinct()

    def involved(tx: DataFrame) -> DataFrame:
        return filters.in_range_months(tx, add_months(first, -12), add_months(last, 1)).join(asked, "bu_id", "left_semi")

    series = ratios.ratio_series(mt_where(spark, data_dir, involved))
    return series.where(F.col("month").between(F.lit(first), F.lit(last)))


def ratio_series_by_business_range(
    spark: SparkSession, data_dir: str, businesses: Sequence[str] | None = None,
    first: dt.date = dt.date(2025, 2, 1), last: dt.date = LIVE_MONTH,
) -> DataFrame:
    """Chart data of the businesses named, or else of all that pending series requests ask for."""
    if businesses is None:
        asked = requests.series_requests_of(tables.read_access_requests(spark, data_dir))
    else:
        asked = spark.createDataFrame([(b,) for b in businesses], "bu_id string")
    return ratio_series_of(spark, data_dir, asked, first, last)


# ------------------------------------------------------- customer sets


def active_customers(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.active_customers(ct(spark, data_dir), month)


def lookback_customers(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.lookback_customers(ct(spark, data_dir), month)


def recurrent_customers(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.recurrent_customers(ct(spark, data_dir), month, min_prior=1)


def recurrent_customers_strict(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.recurrent_customers(ct(spark, data_dir), month, min_prior=2)


def customer_sets(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.customer_sets(filters.in_month(ct(spark, data_dir), month))


def active_count(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.active_count(ct(spark, data_dir), month)


def recurrent_count(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.recurrent_count(ct(spark, data_dir), month)


def customer_counts(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.customer_counts(ct(spark, data_dir), month)


def active_businesses(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.active_businesses(ct(spark, data_dir), month)


def sample_businesses(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return customers.sample_businesses(ct(spark, data_dir), month, SAMPLE_SIZE)


def merge_active(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Live active set grown with the pairs of valid feed rows of the month."""
    stored = customers.active_customers(ct(spark, data_dir), month)
    return customers.merge_active(stored, feed_pairs_in(spark, data_dir, month), month)


def merge_recurrent(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Live recurrent set grown with feed pairs found in the history lookback."""
    tx = ct(spark, data_dir)
    lookback = customers.lookback_customers(tx, month)
    stored = customers.recurrent_members(customers.active_customers(tx, month), lookback)
    return customers.merge_recurrent(stored, feed_pairs_in(spark, data_dir, month), lookback, month)


# -------------------------------------------------------------- ratios


def recurrent_ratio(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    return ratios.recurrent_ratio(ct(spark, data_dir), month)


def ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurrent customer ratio of every business and month, in one pass."""
    return ratios.ratio_series(ct(spark, data_dir), min_prior=1)


def ratio_series_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series with recurrence requiring two lookback transactions."""
    return ratios.ratio_series(ct(spark, data_dir), min_prior=2)


def ratio_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.ratio_map(ratios.ratio_series(ct(spark, data_dir)))


def ratio_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.ratio_history_export(ratios.ratio_series(ct(spark, data_dir)))


def partial_lookback_months(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = ct(spark, data_dir)
    return ratios.partial_lookback_months(tx, ratios.ratio_series(tx))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.approx_active_counts(ct(spark, data_dir))


def approx_ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratios.approx_ratio_series(ct(spark, data_dir))


def live_ratio(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Ratio of the live month so far, feeds included, for each active business."""
    return ratios.month_ratios(mt(spark, data_dir), month)


def daily_ratio_progress(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH,
                         as_of: dt.date = AS_OF.date()) -> DataFrame:
    """The live month's ratio of every business at the end of each day up to ``as_of``, feeds included."""
    return ratios.daily_progress(mt(spark, data_dir), month, as_of)


def ratios_for_businesses(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Live ratio of every business named by a series request; zeros when inactive."""
    req = requests.series_requests_of(tables.read_access_requests(spark, data_dir))
    return ratios.ratios_for_businesses(req, ratios.month_ratios(mt(spark, data_dir), month))


def business_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged ratio series of the business with the most history rows."""
    top = largest_business(ct(spark, data_dir))
    return ratios.ratio_series(mt(spark, data_dir).join(top, "bu_id", "left_semi"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers buy again from the business in later months."""
    return ratios.cohort_retention(mt(spark, data_dir))


def recurrent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's monthly sales and the part that recurrent customers paid."""
    return ratios.recurrent_sales(mt(spark, data_dir))


def history_with_live(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Closed ratios from the history plus live values of the current month."""
    closed = ratios.ratio_series(ct(spark, data_dir))
    live = ratios.month_ratios(mt(spark, data_dir), month)
    return ratios.history_with_live(closed, live, month)


def ratio_report(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """History and live ratio for the five smallest business ids active this month."""
    merged = mt(spark, data_dir)
    sample = customers.sample_businesses(merged, month, SAMPLE_SIZE)
    tx = ct(spark, data_dir)
    closed = ratios.ratio_series(tx.join(sample, "bu_id", "left_semi"))
    live = ratios.month_ratios(merged.join(sample, "bu_id", "left_semi"), month)
    return ratios.history_with_live(closed, live, month)


def reopened_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-months whose ratio changes once late and corrected feed rows apply."""
    return ratios.reopened_months(ratios.ratio_series(ct(spark, data_dir)), ratios.ratio_series(mt(spark, data_dir)))


# --------------------------------------------------------------- audits


def read_lookback_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed pairs with both values present, each once."""
    seed = tables.read_lookback_pairs(spark, data_dir)
    return seed.where(F.col("bu_id").isNotNull() & F.col("pi_id").isNotNull()).distinct()


def seed_drift(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Seed pairs against the lookback computed from the history."""
    table_pairs = customers.pairs(filters.in_lookback(ct(spark, data_dir), month))
    return audit.seed_drift(read_lookback_seed(spark, data_dir), table_pairs)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_arrivals(tables.read_payments(spark, data_dir))


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.conflicting_ids(tables.read_payments(spark, data_dir))


def business_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.business_size_profile(ct(spark, data_dir))


def consumed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.consumed_offsets(tables.read_payment_messages(spark, data_dir))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed records per source, reason and arrival day."""
    return feeds.rejects_by_reason(
        tables.read_payment_files(spark, data_dir), tables.read_payment_messages(spark, data_dir)
    )


def feed_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected records per feed source."""
    return feeds.rejects_summary(
        tables.read_payment_files(spark, data_dir), tables.read_payment_messages(spark, data_dir)
    )


def customer_movement(spark: SparkSession, data_dir: str, before: dt.date = LIVE_MONTH) -> DataFrame:
    """How many customers each business wins, keeps, wins back and loses, month by month."""
    return customers.customer_movement(mt(spark, data_dir), before)


def published_ratios(spark: SparkSession, data_dir: str, before: dt.date = LIVE_MONTH) -> DataFrame:
    """Every closed ratio as it was published and as it is today, with late and corrected rows."""
    then = published.published_series(history_versions(tables.read_payments(spark, data_dir)))
    both = published.compare_published(then, ratios.ratio_series(mt(spark, data_dir)))
    return both.where(F.col("month") < F.lit(before))
