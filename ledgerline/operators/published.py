"""Ratios as they stood when their month closed.

A month closes at the first instant of the next one, UTC.  What arrives later may
change the ratio, but not what was published.  Instead of resolving the history
again for every month, each id's versions are followed once: a version counts for
the months that closed after it arrived and before a greater one did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_month
from ledgerline.operators.ratios import SERIES_COLUMNS, rcr
from ledgerline.operators.resolve import VERSION_COLUMNS


def customer_spans(versions: DataFrame) -> DataFrame:
    """``(bu_id, pi_id, month, since, until)``: the closings at which a customer counts as active in ``month``.

    These are the closings of the months from ``since`` to before ``until``, or all
    later ones where that is null.  Versions of an id that arrive in the same month
    collapse before the shuffle, so the window holds one row for each month at most.
    """
    rank = F.struct(*VERSION_COLUMNS, "t_date", "amt", "bu_id", "pi_id")
    best = versions.groupBy("id", utc_month("arrival").alias("since")).agg(F.max(rank).alias("v"))
    by_closing = Window.partitionBy("id").orderBy("since")
    followed = best.select("since", F.lead("since").over(by_closing).alias("until"), F.max("v").over(by_closing).alias("v"))
    return followed.select("v.bu_id", "v.pi_id", utc_month("v.t_date").alias("month"), "since", "until").distinct()


def _stood(spans: str, closing: Column) -> Column:
    """Whether a span counts at the closing of a month."""
    until = F.col(f"{spans}.until")
    return (F.col(f"{spans}.since") <= closing) & (until.isNull() | (until > closing))


def published_series(versions: DataFrame, months: int = 12) -> DataFrame:
    """The ratio of every business and month from what had arrived when the month closed."""
    spans = customer_spans(versions)
    active = spans.alias("s").where(_stood("s", F.col("s.month"))).select("bu_id", "pi_id", "month").distinct()
    month = F.col("a.month")
    before = (
        (F.col("a.bu_id") == F.col("p.bu_id")) & (F.col("a.pi_id") == F.col("p.pi_id"))
        & (F.col("p.month") < month) & (F.col("p.month") >= F.add_months(month, -months)) & _stood("p", month)
    )
    recurrent = active.alias("a").join(spans.alias("p"), before, "left_semi")
    counted = active.select("bu_id", "month", F.lit(1).alias("a"), F.lit(0).alias("r")).unionByName(
        recurrent.select("bu_id", "month", F.lit(0).alias("a"), F.lit(1).alias("r")))
    sums = counted.groupBy("bu_id", "month").agg(F.sum("a").alias("all_count"), F.sum("r").alias("recur_count"))
    return sums.withColumn("rcr", rcr()).select(*SERIES_COLUMNS)


def compare_published(published: DataFrame, present: DataFrame) -> DataFrame:
    """Published and present ratio of every business and month that has either; nulls where one is missing."""
    old = published.select("bu_id", "month", *[F.col(c).alias(f"published_{c}") for c in SERIES_COLUMNS[2:]])
    both = old.join(present, ["bu_id", "month"], "full_outer")
    return both.select("bu_id", "month", *old.columns[2:], *SERIES_COLUMNS[2:])
