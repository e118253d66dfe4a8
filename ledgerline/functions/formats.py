"""Text forms of months and ratios used by the stored history and displays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(month: Column | str) -> Column:
    """Year, hyphen and unpadded month number, e.g. '2025-9' or '2025-12'."""
    m = _c(month)
    return F.format_string("%d-%d", F.year(m), F.month(m))


def display_ratio(recur_count: Column | str, all_count: Column | str) -> Column:
    """recur/all rounded half up to four decimals, e.g. '0.6000' or '1.0000'.

    Rounds the exact fraction with integer arithmetic, so no binary floating
    point error can move a value across a rounding boundary.
    """
    r, a = _c(recur_count).cast("bigint"), _c(all_count).cast("bigint")
    num, den = r * 20000 + a, a * 2
    scaled = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.format_string("%d.%04d", (scaled / 10000).cast("bigint"), F.pmod(scaled, F.lit(10000)))


def stored_ratio(ratio: Column | str) -> Column:
    """Ratio as the text of the nearest 32-bit float, the stored form."""
    return _c(ratio).cast("float").cast("string")
