"""Recurrent customer ratio (RCR).

For business b and calendar month M:

    active(b, M)    = distinct instruments that paid b during M
    lookback(b, M)  = instruments with at least ``min_prior`` payments to b in
                      [start of M - 12 months, start of M)
    recurrent(b, M) = active(b, M) and lookback(b, M)
    rcr(b, M)       = |recurrent| / |active|

The full series is computed in one pass: count transactions per
(bu_id, pi_id, month) with map-side combining, sum those counts over a range
frame of the twelve previous month indexes within each (bu_id, pi_id), then
count per (bu_id, month).  Every shuffle moves pre-aggregated rows, and no
group is keyed by business alone until the final, partially aggregated count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import add_months, as_month, month_index, utc_date, utc_instant
from ledgerline.functions.formats import display_ratio, month_label, stored_ratio
from ledgerline.operators import customers, filters

SERIES_COLUMNS = ["bu_id", "month", "all_count", "recur_count", "rcr"]


def rcr(recur: str = "recur_count", total: str = "all_count") -> F.Column:
    """recur/total as a double, 0.0 when total is 0 or missing."""
    return F.coalesce(F.try_divide(F.col(recur).cast("double"), F.col(total).cast("double")), F.lit(0.0))


def monthly_pair_counts(tx: DataFrame) -> DataFrame:
    """Transactions per (bu_id, pi_id, month)."""
    return tx.groupBy("bu_id", "pi_id", "month").agg(F.count(F.lit(1)).alias("n"))


def ratio_series(tx: DataFrame, min_prior: int = 1, months: int = 12) -> DataFrame:
    """RCR for every (bu_id, month) with customers, over the whole history."""
    return series_from_counts(monthly_pair_counts(tx), min_prior, months)


def series_from_counts(counts: DataFrame, min_prior: int = 1, months: int = 12) -> DataFrame:
    """The ratio series from ``monthly_pair_counts``."""
    counts = counts.withColumn("m_idx", month_index("month"))
    frame = Window.partitionBy("bu_id", "pi_id").orderBy("m_idx").rangeBetween(-months, -1)
    prior = F.coalesce(F.sum("n").over(frame), F.lit(0))
    flagged = counts.select("bu_id", "month", (prior >= min_prior).alias("recurrent"))
    return series_from_flags(flagged)


def recurrent_sales(tx: DataFrame, min_prior: int = 1, months: int = 12) -> DataFrame:
    """Amount sold by every business in every month, and how much of it to recurrent customers.

    Sales are summed per customer and month before anything is grouped by
    business, so a very large business is no larger a task than others.
    """
    sums = tx.groupBy("bu_id", "pi_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amt").cast("bigint")).alias("amt")
    ).withColumn("m_idx", month_index("month"))
    frame = Window.partitionBy("bu_id", "pi_id").orderBy("m_idx").rangeBetween(-months, -1)
    prior = F.coalesce(F.sum("n").over(frame), F.lit(0))
    recurrent = F.when(prior >= min_prior, F.col("amt")).otherwise(F.lit(0))
    flagged = sums.select("bu_id", "month", "amt", recurrent.alias("recur_amt"))
    return flagged.groupBy("bu_id", "month").agg(F.sum("amt").alias("total_amt"), F.sum("recur_amt").alias("recur_amt"))


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Of the customers who first bought from a business in a month, the share active in each later month.

    The last window has at most one row for each month of a cohort.
    """
    first = Window.partitionBy("bu_id", "pi_id")
    active = tx.select("bu_id", "pi_id", "month").distinct().withColumn("cohort", F.min("month").over(first))
    counts = active.groupBy("bu_id", "cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("bu_id", "cohort"))
    return counts.withColumn("cohort_size", size).select(
        "bu_id", "cohort", "month", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def series_from_flags(flagged: DataFrame) -> DataFrame:
    """(bu_id, month, recurrent) member rows -> counts and ratio per (bu_id, month)."""
    out = flagged.groupBy("bu_id", "month").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.count_if(F.col("recurrent")).alias("recur_count"),
    )
    return out.select(*SERIES_COLUMNS[:4], rcr().alias("rcr"))


def month_ratios(tx: DataFrame, month: dt.date | str, min_prior: int = 1, months: int = 12) -> DataFrame:
    """RCR of one month for every business active in it.

    Reads only the thirteen months involved and needs two shuffles: one per
    (bu_id, pi_id) and one partially aggregated per business.
    """
    m = as_month(month)
    flags = customers.month_flags(tx, m, min_prior, months)
    return series_from_flags(flags.select("bu_id", F.lit(m).alias("month"), "recurrent"))


def daily_progress(tx: DataFrame, month: dt.date | str, as_of: dt.date, min_prior: int = 1,
                   months: int = 12) -> DataFrame:
    """Ratio of ``month`` as it stood at the end of each of its days up to ``as_of``, for every business.

    One pass: each (bu_id, pi_id) active in the month gets the UTC day of its
    first transaction there and its recurrence flag (the lookback does not
    change within the month).  Per (bu_id, day) the new active and recurrent
    members are counted, and a running sum over the days of each business
    gives the counts to date.  A business has a row for every day from its
    first active day to ``as_of`` or the month's end, whichever comes first, so
    the window per business holds at most 31 rows.  Later transactions have no
    effect.
    """
    m = as_month(month)
    window = filters.in_range_months(tx, add_months(m, -months), add_months(m, 1))
    in_m = F.col("t_date") >= F.lit(utc_instant(m))
    per_pair = window.groupBy("bu_id", "pi_id").agg(
        F.min(F.when(in_m, utc_date("t_date"))).alias("first_day"),
        F.count_if(~in_m).alias("n_prior"),
    ).where(F.col("first_day") <= F.lit(as_of))
    per_day = per_pair.groupBy("bu_id", "first_day").agg(
        F.count(F.lit(1)).alias("new_all"), F.count_if(F.col("n_prior") >= min_prior).alias("new_recur")
    )
    last_day = min(add_months(m, 1) - dt.timedelta(days=1), as_of)
    days = per_day.groupBy("bu_id").agg(F.min("first_day").alias("d0")).select(
        "bu_id", F.explode(F.sequence(F.col("d0"), F.lit(last_day))).alias("day")
    )
    filled = days.join(per_day.withColumnRenamed("first_day", "day"), ["bu_id", "day"], "left")
    running = Window.partitionBy("bu_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.select(
        "bu_id",
        "day",
        F.sum(F.coalesce("new_all", F.lit(0))).over(running).cast("bigint").alias("all_count"),
        F.sum(F.coalesce("new_recur", F.lit(0))).over(running).cast("bigint").alias("recur_count"),
    )
    return out.select("bu_id", F.lit(m).alias("month"), "day", "all_count", "recur_count", rcr().alias("rcr"))


def recurrent_ratio(tx: DataFrame, month: dt.date | str, min_prior: int = 1) -> DataFrame:
    """RCR of ``month`` for every business known to ``tx``; 0.0 without customers."""
    known = tx.select("bu_id").distinct()
    return known.join(month_ratios(tx, month, min_prior), "bu_id", "left").select(
        "bu_id", F.coalesce("rcr", F.lit(0.0)).alias("rcr")
    )


def ratios_for_businesses(businesses: DataFrame, ratios: DataFrame) -> DataFrame:
    """Attach counts and ratio to each listed business; unknown or inactive get zeros."""
    listed = businesses.select("bu_id").where(F.col("bu_id").isNotNull()).distinct()
    return listed.join(ratios.select("bu_id", "all_count", "recur_count", "rcr"), "bu_id", "left").select(
        "bu_id",
        F.coalesce("all_count", F.lit(0).cast("bigint")).alias("all_count"),
        F.coalesce("recur_count", F.lit(0).cast("bigint")).alias("recur_count"),
        F.coalesce("rcr", F.lit(0.0)).alias("rcr"),
    )


def history_with_live(closed: DataFrame, live: DataFrame, live_month: dt.date | str) -> DataFrame:
    """Closed ratios before the live month plus the live month's values.

    A live row wins over a closed row of the same (bu_id, month); closed rows
    of the live month itself are dropped.
    """
    m = as_month(live_month)
    before = closed.where(F.col("month") < F.lit(m)).select(*SERIES_COLUMNS, F.lit(False).alias("live"))
    now = live.where(F.col("month") == F.lit(m)).select(*SERIES_COLUMNS, F.lit(True).alias("live"))
    return before.unionByName(now)


def ratio_map(series: DataFrame) -> DataFrame:
    """Each business's ratio history as a month-label -> rcr map.

    A business has at most one entry per calendar month, so the map is bounded
    by the length of the history, not by the business's size.
    """
    entry = F.struct(month_label("month").alias("k"), F.col("rcr").alias("v"))
    return series.groupBy("bu_id").agg(F.map_from_entries(F.collect_list(entry)).alias("history"))


def ratio_history_export(series: DataFrame) -> DataFrame:
    """Month labels plus four-decimal display and 32-bit stored text of the ratio."""
    return series.select(
        "bu_id",
        "month",
        month_label("month").alias("label"),
        display_ratio("recur_count", "all_count").alias("display"),
        stored_ratio("rcr").alias("stored"),
    )


def partial_lookback_months(tx: DataFrame, series: DataFrame, months: int = 12) -> DataFrame:
    """Ratio points with fewer than ``months`` months of the business's history behind them."""
    first = tx.groupBy("bu_id").agg(F.min("month").alias("first_month"))
    span = (month_index("month") - month_index("first_month")).cast("int")
    return (
        series.join(first, "bu_id")
        .where(span < months)
        .select("bu_id", "month", span.alias("months_of_history"), "rcr")
    )


def reopened_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """(bu_id, month) points whose counts differ between two series."""
    o = old.select("bu_id", "month", F.col("all_count").alias("old_all_count"),
                   F.col("recur_count").alias("old_recur_count"))
    n = new.select("bu_id", "month", F.col("all_count").alias("new_all_count"),
                   F.col("recur_count").alias("new_recur_count"))
    both = o.join(n, ["bu_id", "month"], "full_outer")
    changed = ~(F.col("old_all_count").eqNullSafe(F.col("new_all_count"))) | ~(
        F.col("old_recur_count").eqNullSafe(F.col("new_recur_count"))
    )
    return both.where(changed).select(
        "bu_id", "month", "old_all_count", "old_recur_count", "new_all_count", "new_recur_count"
    )


def approx_active_counts(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct instruments per (bu_id, month) from HLL sketches.

    The sketches are mergeable, so per-month summaries can be stored and
    combined without the exact sets; small groups are counted exactly by the
    sketch's list mode.
    """
    return tx.groupBy("bu_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pi_id", lg_config_k)).cast("double").alias("approx_all_count")
    )


def customer_sketches(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of the instruments of each (bu_id, month)."""
    return tx.groupBy("bu_id", "month").agg(F.hll_sketch_agg("pi_id", lg_config_k).alias("sketch"))


def approx_ratio_series(tx: DataFrame, months: int = 12, lg_config_k: int = 14) -> DataFrame:
    """Approximate RCR of every (bu_id, month) from per-month HLL sketches of ``tx``."""
    return approx_ratio_from_sketches(customer_sketches(tx, lg_config_k), months)


def approx_ratio_from_sketches(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Approximate RCR from stored (bu_id, month, sketch) rows by inclusion-exclusion.

    |active and lookback| = |active| + |lookback| - |active or lookback|,
    where the lookback sketch is the union of the previous ``months`` monthly
    sketches of the business.  Each sketch is sent to the ``months`` following
    months, so the shuffle grows with the number of business-months, not with
    transactions, and a stored sketch table answers without the transactions.

    Each estimate is off by about 0.8 per cent (2^14 registers), and the ratio
    by about 0.01 times the lookback's size over the active set's: good where
    these are alike, and useless for a few active customers of a business with
    a hundred times as many before.  Use the exact series there.
    """
    shifted = sketches.select(
        "bu_id",
        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"),
        "month",
        "sketch",
    ).select("bu_id", F.add_months("month", F.col("k")).alias("month"), "sketch")
    lookback = shifted.groupBy("bu_id", "month").agg(F.hll_union_agg("sketch", True).alias("prior"))
    joined = sketches.join(lookback, ["bu_id", "month"], "left")
    a = F.hll_sketch_estimate("sketch")
    union_est = F.hll_sketch_estimate(F.hll_union("sketch", "prior", True))
    inter = F.when(F.col("prior").isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), a + F.hll_sketch_estimate("prior") - union_est)
    )
    out = joined.select(
        "bu_id",
        "month",
        a.cast("double").alias("approx_all_count"),
        F.least(inter, a).cast("double").alias("approx_recur_count"),
    )
    return out.withColumn("approx_rcr", rcr("approx_recur_count", "approx_all_count"))
