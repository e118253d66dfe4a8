"""Time and key filters over a transactions frame.

All ranges are half-open on ``t_date`` with midnight-UTC literal bounds, the
form Parquet predicate pushdown understands.  On a month-partitioned table the
same calls also prune partitions, because the ``month`` predicate is added
explicitly (a range on ``t_date`` alone does not prune ``month``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import add_months, as_day, as_month, in_range


def _between(tx: DataFrame, start: dt.date, stop: dt.date) -> DataFrame:
    cond = in_range("t_date", start, stop)
    if "month" in tx.columns:
        cond = cond & (F.col("month") >= F.lit(as_month(start))) & (F.col("month") < F.lit(stop))
    return tx.where(cond)


def in_range_months(tx: DataFrame, start: dt.date, stop: dt.date) -> DataFrame:
    """Transactions from the first instant of ``start`` to that of ``stop`` (excluded)."""
    return _between(tx, as_month(start), as_month(stop))


def in_month(tx: DataFrame, month: dt.date | str) -> DataFrame:
    """Transactions of one calendar month."""
    m = as_month(month)
    return _between(tx, m, add_months(m, 1))


def on_day(tx: DataFrame, day: dt.date | str) -> DataFrame:
    """Transactions of one calendar day."""
    d = as_day(day)
    return _between(tx, d, d + dt.timedelta(days=1))


def in_lookback(tx: DataFrame, month: dt.date | str, months: int = 12) -> DataFrame:
    """Transactions of the ``months`` whole months before ``month``."""
    m = as_month(month)
    return _between(tx, add_months(m, -months), m)


def in_previous_month(tx: DataFrame, month: dt.date | str) -> DataFrame:
    """Transactions of the month before ``month``, across a year change."""
    return in_month(tx, add_months(as_month(month), -1))


def lookup_transactions(tx: DataFrame, bu_id: str, pi_id: str) -> DataFrame:
    """All transactions of one business and payment instrument."""
    return tx.where((F.col("bu_id") == F.lit(bu_id)) & (F.col("pi_id") == F.lit(pi_id)))
