"""UTC calendar arithmetic that does not depend on the session time zone.

Month and day boundaries are always UTC.  Spark's own ``to_date`` and
``trunc`` on a timestamp follow ``spark.sql.session.timeZone``; deriving the
date from the epoch instead keeps every result stable whatever the session
says.  Parameters (months, days) are plain Python dates, turned into literal
instants so that range predicates reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def month_index(month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    m = F.col(month) if isinstance(month, str) else month
    return F.year(m) * 12 + F.month(m) - 1


def month_number(month: dt.date) -> int:
    """What ``month_index`` gives for a date in Python."""
    return month.year * 12 + month.month - 1


def as_month(value: dt.date | str) -> dt.date:
    """Normalise '2025-12', '2025-12-01' or a date to the first day of the month."""
    if isinstance(value, str):
        parts = value.split("-")
        return dt.date(int(parts[0]), int(parts[1]), 1)
    return dt.date(value.year, value.month, 1)


def as_day(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def add_months(month: dt.date, n: int) -> dt.date:
    idx = month_number(month) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def utc_instant(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day`` as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def ts_lit(day: dt.date) -> Column:
    """Literal TIMESTAMP for midnight UTC of ``day``."""
    return F.lit(utc_instant(day))


def in_range(ts: Column | str, start: dt.date, stop: dt.date) -> Column:
    """Half-open test start <= ts < stop, both bounds midnight UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_lit(start)) & (c < ts_lit(stop))


def month_of_instant(instant: dt.datetime) -> dt.date:
    """UTC month containing an aware or UTC-naive datetime."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc)
    return dt.date(instant.year, instant.month, 1)
