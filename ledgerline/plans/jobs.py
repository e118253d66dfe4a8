"""Jobs over the stored tables.

Every job takes its dates as arguments, never from the clock, and is
repeatable: rerunning it with the same inputs leaves the same tables.

* ``bootstrap``         seed the live month's lookback, active and recurrent sets.
* ``daily_update``      fold one day's transactions into the live sets.
* ``close_month``       store the final ratios of the month before the run date.
* ``monthly_rollover``  close the previous month, then rebuild the new month's sets.
* ``backfill``          store the closed ratio of every past month at once.
* ``import_file``       apply a large text file, such as another system's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import add_months, as_day, as_month, month_of_instant
from ledgerline.operators import customers, filters, ratios
from ledgerline.operators.resolve import feed_versions
from ledgerline.plans import customer_sets as sets
from ledgerline.plans import ratio_history as history
from ledgerline.plans import transactions_table as txn
from ledgerline.plans.files import remove_own
from ledgerline.plans.workspace import new_workspace
from ledgerline.sources import feeds
from ledgerline.sources.bulk_text import numbered_lines


def bootstrap(spark: SparkSession, sets_root: str, seed_pairs: DataFrame, tx: DataFrame,
              month: dt.date | str, min_prior: int = 1) -> DataFrame:
    """Replace the month's three sets: lookback from the seed, active and recurrent from ``tx``.

    The seed lists pairs without counts, so only the one-transaction rule can
    be applied; any other threshold is refused.
    """
    if min_prior != 1:
        raise ValueError("the lookback seed carries no counts; only min_prior=1 is supported")
    m = as_month(month)
    seed = seed_pairs.where(F.col("bu_id").isNotNull() & F.col("pi_id").isNotNull())
    sets.replace_members(spark, sets_root, "lookback", m, seed)
    sets.replace_members(spark, sets_root, "active", m, customers.active_customers(tx, m))
    lookback = sets.read_set(spark, sets_root, "lookback", m)
    active = sets.read_set(spark, sets_root, "active", m)
    sets.replace_members(spark, sets_root, "recurrent", m, customers.recurrent_members(active, lookback))
    return sets.read_sets(spark, sets_root, m)


def daily_update(spark: SparkSession, sets_root: str, tx: DataFrame, day: dt.date | str,
                 month: dt.date | str | None = None) -> DataFrame:
    """Add the day's pairs to the active set and, when in the lookback, to the recurrent set."""
    d = as_day(day)
    m = as_month(month or d)
    day_pairs = customers.pairs(filters.on_day(tx, d))
    lookback = sets.read_set(spark, sets_root, "lookback", m)
    sets.add_members(spark, sets_root, "active", m, day_pairs)
    sets.add_members(spark, sets_root, "recurrent", m, customers.recurrent_members(day_pairs, lookback))
    return sets.read_sets(spark, sets_root, m)


def closed_month_of(as_of: dt.datetime | dt.date) -> dt.date:
    """The month before the one containing ``as_of`` (UTC)."""
    if isinstance(as_of, dt.datetime):
        current = month_of_instant(as_of)
    else:
        current = as_month(as_of)
    return add_months(current, -1)


def close_month(spark: SparkSession, history_root: str, tx: DataFrame,
                as_of: dt.datetime | dt.date) -> DataFrame:
    """Store the final ratio of every business active in the month before ``as_of``."""
    m = closed_month_of(as_of)
    history.write_month(spark, history_root, m, ratios.month_ratios(tx, m))
    return history.read_history(spark, history_root).where(F.col("month") == F.lit(m))


def close_month_from_sets(spark: SparkSession, history_root: str, sets_root: str, month: dt.date) -> None:
    """Store a month's ratios from its stored active and recurrent sets."""
    active = sets.read_set(spark, sets_root, "active", month)
    recurrent = sets.read_set(spark, sets_root, "recurrent", month)
    flagged = active.join(
        recurrent.select("bu_id", "pi_id", F.lit(True).alias("recurrent")), ["bu_id", "pi_id"], "left"
    ).select("bu_id", "month", F.coalesce("recurrent", F.lit(False)).alias("recurrent"))
    history.write_month(spark, history_root, month, ratios.series_from_flags(flagged))


def rebuild_sets(spark: SparkSession, sets_root: str, tx: DataFrame, month: dt.date,
                 bought: DataFrame | None = None) -> None:
    """Replace the month's lookback, active and recurrent sets from ``tx``.

    One aggregation over the thirteen months involved finds the months in which each
    customer bought; the three sets are cut from that cached result, so the transactions
    are scanned once.  Pass these months as ``bought`` (see ``customers.purchase_months``)
    when they are stored already; then they are only read.
    """
    start = add_months(month, -12)
    own = bought is None
    if own:
        bought = customers.purchase_months(tx, start, month).persist()
    now, before = customers.bought_in(month, month), customers.bought_in(start, add_months(month, -1))
    try:
        for name, members in (("lookback", before), ("active", now), ("recurrent", now & before)):
            sets.replace_members(spark, sets_root, name, month, bought.where(members), unique=True)
    finally:
        if own:
            bought.unpersist()


def monthly_rollover(spark: SparkSession, sets_root: str, history_root: str, tx: DataFrame,
                     as_of: dt.datetime | dt.date, close_from_sets: bool = False,
                     bought: DataFrame | None = None) -> DataFrame:
    """Close the previous month, then rebuild the sets of the month containing ``as_of``.

    By default the closed ratio is computed from the transactions, so a rerun
    gives the same value.  ``close_from_sets`` closes from the previous month's
    stored sets instead, as a month-by-month replay does.  ``bought`` are the stored
    purchase months of ``tx``, if there are any (see ``rebuild_sets``).
    """
    prev = closed_month_of(as_of)
    m = add_months(prev, 1)
    if close_from_sets:
        close_month_from_sets(spark, history_root, sets_root, prev)
    else:
        close_month(spark, history_root, tx, as_of)
    rebuild_sets(spark, sets_root, tx, m, bought)
    return sets.read_sets(spark, sets_root, m)


def backfill(spark: SparkSession, history_root: str, tx: DataFrame, before: dt.date | str | None) -> DataFrame:
    """Replace the history with the ratio of every business and month before ``before`` (all when None)."""
    rows = ratios.ratio_series(tx)
    if before is not None:
        rows = rows.where(F.col("month") < F.lit(as_month(before)))
    history.replace_history(history_root, rows)
    return history.read_history(spark, history_root)


def rollover_replay(spark: SparkSession, sets_root: str, history_root: str, tx: DataFrame,
                    first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Run the rollover for every month from ``first`` to ``last`` in order; returns the history.

    The transactions are brought together by customer once, for all months.  Each
    rollover reads that result, instead of thirteen months of transactions.
    """
    m, stop = as_month(first), as_month(last)
    if m > stop:
        return history.read_history(spark, history_root)
    stage = new_workspace(spark, "purchase_months")
    customers.purchase_months(tx, add_months(m, -12), stop).sortWithinPartitions(*customers.PAIR).write.parquet(stage)
    bought = spark.read.parquet(stage)
    while m <= stop:
        monthly_rollover(spark, sets_root, history_root, tx, m, close_from_sets=True, bought=bought)
        m = add_months(m, 1)
    remove_own(spark, stage)
    return history.read_history(spark, history_root)


def daily_replay(spark: SparkSession, sets_root: str, tx: DataFrame, month: dt.date | str) -> DataFrame:
    """Build a month's active and recurrent sets day by day from its lookback."""
    m = as_month(month)
    sets.replace_members(spark, sets_root, "lookback", m, customers.lookback_customers(tx, m))
    empty = tx.sparkSession.createDataFrame([], sets.MEMBER_SCHEMA)
    sets.replace_members(spark, sets_root, "active", m, empty)
    sets.replace_members(spark, sets_root, "recurrent", m, empty)
    d = m
    while d < add_months(m, 1):
        daily_update(spark, sets_root, tx, d, m)
        d += dt.timedelta(days=1)
    return sets.read_sets(spark, sets_root, m, ["active", "recurrent"])


def import_file(spark: SparkSession, root: str, table: str, path: str, arrival: dt.datetime) -> DataFrame:
    """Apply the valid lines of one text file to the transactions table; returns each id's ``line_no``.

    Of the lines of one id the last in the file wins.  ``arrival`` is when the file
    reached the platform: feed records that came later still win.  Invalid lines go to
    ``<root>/rejects`` with their number.  Importing the file again changes nothing.
    """
    lines = numbered_lines(spark, path).select(F.lit(path).alias("file_name"), "line_no", "line", F.lit(arrival).alias("landed_at"))
    feeds.decode_file_lines(lines).write.mode("overwrite").parquet(f"{root}/lines", compression=txn.COMPRESSION)
    decoded = spark.read.parquet(f"{root}/lines")
    decoded.where(~F.col("valid")).select("file_name", "line_no", "raw", "reason").write.mode("overwrite").parquet(f"{root}/rejects")
    fields = ["amt", "t_date", "bu_id", "pi_id", "arrival"]
    last = decoded.where("valid").groupBy("id").agg(F.max(F.struct("line_no", *fields)).alias("x"))
    last.select("id", "x.*").write.mode("overwrite").parquet(f"{root}/last_lines", compression=txn.COMPRESSION)
    last = spark.read.parquet(f"{root}/last_lines")
    txn.fold(spark, table, feed_versions(last))
    return last.select("id", "line_no")
