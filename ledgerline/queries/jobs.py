"""Jobs that write stored tables, each a function of ``(spark, data_dir)``.

Each call works in a fresh folder under the session's shared checkpoint root
(see ``ledgerline.plans.workspace``) and returns the table it stored, read
back.  Jobs about one month or day resolve the transactions they need and store
only their own result.  Transactions used by many steps are first written as the
month-partitioned transactions table, so later steps prune months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import add_months, in_range
from ledgerline.operators import customers, filters, ratios, requests
from ledgerline.operators.changes import transaction_changes as changes_of
from ledgerline.operators.resolve import feed_versions, history_versions, incomplete, merged_versions
from ledgerline.plans import customer_sets as sets
from ledgerline.plans import jobs, nightly
from ledgerline.plans import ratio_history as history
from ledgerline.plans import transactions_table as txn
from ledgerline.plans.workspace import new_workspace
from ledgerline.queries.batch import AS_OF, LIVE_MONTH, REPORT_MONTH, ct, largest_business, mt, mt_where, updates
from ledgerline.sources import feeds, tables

FIRST_MONTH = dt.date(2022, 1, 1)
UPDATE_DAY = dt.date(2026, 1, 16)


def stored_history(spark: SparkSession, data_dir: str, root: str) -> str:
    """Load the history log as the transactions table under ``root``; returns its path."""
    path = f"{root}/transactions"
    txn.load(spark, history_versions(tables.read_payments(spark, data_dir)), path)
    return path


def stored_merged(spark: SparkSession, data_dir: str, root: str) -> str:
    """Transactions table of the history with both feeds applied; returns its path.

    History and feed versions are resolved together by one aggregation and
    written once.
    """
    path = f"{root}/transactions"
    txn.load(spark, merged_versions(tables.read_payments(spark, data_dir), updates(spark, data_dir)), path)
    return path


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history log into the month-partitioned table, quarantining incomplete rows."""
    root = new_workspace(spark, "load_history")
    payments = tables.read_payments(spark, data_dir)
    incomplete(payments).write.mode("overwrite").parquet(f"{root}/quarantine")
    path = stored_history(spark, data_dir, root)
    return txn.read_current(spark, path)


def lookup_stored_transactions(spark: SparkSession, data_dir: str, bu_id: str | None = None,
                               pi_id: str | None = None) -> DataFrame:
    """Transactions of one business and instrument from the stored table, feed rows included.

    Without arguments the pair is that of the earliest complete lookup request.
    Further pairs are looked up in the same table with ``txn.lookup``.
    """
    path = stored_merged(spark, data_dir, new_workspace(spark, "lookup_stored_transactions"))
    if bu_id is None or pi_id is None:
        asked = requests.lookup_requests(tables.read_access_requests(spark, data_dir)).orderBy("request_id").first()
        bu_id, pi_id = (asked["bu_id"], asked["pi_id"]) if asked else (None, None)
    return txn.lookup(spark, path, bu_id, pi_id)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current transactions by month and report each partition read back."""
    root = new_workspace(spark, "write_partitioned")
    path = stored_history(spark, data_dir, root)
    return (
        txn.read_stored(spark, path)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("bu_id").alias("n_businesses"))
    )


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all landed file lines as one batch to the stored history table."""
    root = new_workspace(spark, "upsert_transactions")
    path = stored_history(spark, data_dir, root)
    files = feeds.decode_file_lines(tables.read_payment_files(spark, data_dir))
    txn.fold(spark, path, feed_versions(feeds.valid_updates(files)))
    return txn.read_current(spark, path)


def compact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold feed rows appended to the log into the months they change."""
    root = new_workspace(spark, "compact_transactions")
    path = stored_history(spark, data_dir, root)
    txn.append_log(feed_versions(updates(spark, data_dir)), path, "feeds", 0)
    return txn.compact(spark, path)


def compaction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows waiting in the transactions log per month, to schedule compaction."""
    root = new_workspace(spark, "compaction_status")
    path = stored_history(spark, data_dir, root)
    files = feeds.decode_file_lines(tables.read_payment_files(spark, data_dir))
    msgs = feeds.decode_message_records(feeds.distinct_messages(tables.read_payment_messages(spark, data_dir)))
    txn.append_log(feed_versions(feeds.valid_updates(files)), path, "files", 0)
    txn.append_log(feed_versions(feeds.valid_updates(msgs)), path, "messages", 0)
    return txn.pending_summary(spark, path)


def add_members(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """Append the live month's new feed pairs to the stored active set; returns the appended members."""
    root = new_workspace(spark, "add_members")
    tx = ct(spark, data_dir)
    sets.replace_members(spark, f"{root}/sets", "active", month, customers.active_customers(tx, month))
    u = updates(spark, data_dir).where(in_range("t_date", month, add_months(month, 1)))
    return sets.add_members(spark, f"{root}/sets", "active", month, u, return_new=True)


def replace_members(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    """Fill a month's active set from the history, then replace it from merged transactions."""
    root = new_workspace(spark, "replace_members")
    sets.replace_members(spark, f"{root}/sets", "active", month,
                         customers.active_customers(ct(spark, data_dir), month))
    sets.replace_members(spark, f"{root}/sets", "active", month,
                         customers.active_customers(mt(spark, data_dir), month))
    return sets.read_set(spark, f"{root}/sets", "active", month)


def upsert_ratio_history(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    """Write a month's ratios from the history, then again from merged transactions."""
    root = new_workspace(spark, "upsert_ratio_history")
    history.write_month(spark, f"{root}/ratios", month, ratios.month_ratios(ct(spark, data_dir), month))
    history.write_month(spark, f"{root}/ratios", month, ratios.month_ratios(mt(spark, data_dir), month))
    return history.read_history(spark, f"{root}/ratios").where(F.col("month") == F.lit(month))


def read_ratio_history(spark: SparkSession, data_dir: str, before: dt.date = LIVE_MONTH) -> DataFrame:
    """Every stored closed month of the business with the most history rows."""
    root = new_workspace(spark, "read_ratio_history")
    tx = txn.read_current(spark, stored_history(spark, data_dir, root))
    jobs.backfill(spark, f"{root}/ratios", tx, before)
    return history.read_business(spark, f"{root}/ratios", largest_business(tx))


def backfill_ratio_history(spark: SparkSession, data_dir: str, before: dt.date = LIVE_MONTH) -> DataFrame:
    """Store the closed ratio of every business and past month, feeds included."""
    root = new_workspace(spark, "backfill_ratio_history")
    tx = txn.read_current(spark, stored_merged(spark, data_dir, root))
    return jobs.backfill(spark, f"{root}/ratios", tx, before)


def close_month(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Store the final ratios of the month before ``as_of`` from merged transactions."""
    root = new_workspace(spark, "close_month")
    return jobs.close_month(spark, f"{root}/ratios", mt(spark, data_dir), as_of)


def bootstrap_state(spark: SparkSession, data_dir: str, month: dt.date = LIVE_MONTH) -> DataFrame:
    """The live month's three sets from the seed and the history."""
    root = new_workspace(spark, "bootstrap_state")
    seed = tables.read_lookback_pairs(spark, data_dir)
    return jobs.bootstrap(spark, f"{root}/sets", seed, ct(spark, data_dir), month)


def daily_update(spark: SparkSession, data_dir: str, day: dt.date = UPDATE_DAY,
                 month: dt.date = LIVE_MONTH) -> DataFrame:
    """Bootstrap the live sets, then fold one day of merged transactions into them."""
    root = new_workspace(spark, "daily_update")
    jobs.bootstrap(spark, f"{root}/sets", tables.read_lookback_pairs(spark, data_dir), ct(spark, data_dir), month)
    of_day = mt_where(spark, data_dir, lambda tx: filters.on_day(tx, day))
    return jobs.daily_update(spark, f"{root}/sets", of_day, day, month)


def monthly_rollover(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Close the previous month and rebuild the live month's sets from merged transactions."""
    root = new_workspace(spark, "monthly_rollover")
    tx = txn.read_current(spark, stored_merged(spark, data_dir, root))
    return jobs.monthly_rollover(spark, f"{root}/sets", f"{root}/ratios", tx, as_of)


def rollover_replay(spark: SparkSession, data_dir: str, first: dt.date = FIRST_MONTH,
                    last: dt.date = LIVE_MONTH) -> DataFrame:
    """Rebuild the ratio history by running the rollover month after month."""
    root = new_workspace(spark, "rollover_replay")
    tx = txn.read_current(spark, stored_history(spark, data_dir, root))
    return jobs.rollover_replay(spark, f"{root}/sets", f"{root}/ratios", tx, first, last)


def daily_replay(spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    """Build a month's sets day by day from the history."""
    root = new_workspace(spark, "daily_replay")
    tx = txn.read_current(spark, stored_history(spark, data_dir, root))
    return jobs.daily_replay(spark, f"{root}/sets", tx, month)



def nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, then run one night for each day on which feed records arrived.

    Returns what each night took in and changed.
    """
    root = new_workspace(spark, "nightly_cycle")
    nightly.load_history(spark, root, history_versions(tables.read_payments(spark, data_dir)))
    records = feeds.file_records(tables.read_payment_files(spark, data_dir)).unionByName(
        feeds.message_records(tables.read_payment_messages(spark, data_dir)))
    for day in nightly.arrival_days(records):
        nightly.run_night(spark, root, records, day)
    return nightly.read_reports(spark, root)


def transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every change that the feeds make to the transactions, for other systems to follow."""
    path = f"{new_workspace(spark, 'transaction_changes')}/changes"
    changes_of(ct(spark, data_dir), updates(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: The quarters and years of the closed history, by first and last month.
PERIODS = [(dt.date(y, m, 1), dt.date(y, m + n - 1, 1)) for y in range(2022, 2026) for n in (3, 12) for m in range(1, 13, n)]


def ratio_by_period(spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS) -> DataFrame:
    """Customers and recurrent customer ratio of each business by quarter and year.

    The customers of every month are stored first; other periods can be answered from them alone.
    """
    path = f"{new_workspace(spark, 'ratio_by_period')}/customer_months"
    mt(spark, data_dir).select("bu_id", "pi_id", "month").distinct().write.mode("overwrite").parquet(path)
    return customers.by_period(spark.read.parquet(path), periods)
