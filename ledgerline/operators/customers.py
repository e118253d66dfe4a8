"""Customer sets of a business and month, kept as rows.

A set is a frame of (month, bu_id, pi_id) rows, one per member.  Rows, not
arrays, keep the work spread over (bu_id, pi_id): a business with a tenth of
all transactions still splits into many small groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import add_months, as_month, month_index, month_number, utc_instant, utc_month
from ledgerline.operators import filters

PAIR = ["bu_id", "pi_id"]
SET_COLUMNS = ["month", "bu_id", "pi_id"]
#: Periods, or months, whose flags share one bigint.
PERIOD_BITS = 60


def pairs(df: DataFrame) -> DataFrame:
    """Distinct (bu_id, pi_id) pairs."""
    return df.select(*PAIR).distinct()


def tag_month(df: DataFrame, month: dt.date | str) -> DataFrame:
    return df.select(F.lit(as_month(month)).alias("month"), *PAIR)


def active_customers(tx: DataFrame, month: dt.date | str) -> DataFrame:
    """Distinct customers of each business during ``month`` (the active set)."""
    return tag_month(pairs(filters.in_month(tx, month)), month)


def lookback_customers(tx: DataFrame, month: dt.date | str, months: int = 12) -> DataFrame:
    """Distinct customers of each business in the months before ``month``."""
    return tag_month(pairs(filters.in_lookback(tx, month, months)), month)


def lookback_counts(tx: DataFrame, month: dt.date | str, months: int = 12) -> DataFrame:
    """Transactions per (bu_id, pi_id) in the lookback window of ``month``."""
    return filters.in_lookback(tx, month, months).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_prior"))


def recurrent_members(active: DataFrame, lookback: DataFrame) -> DataFrame:
    """Active members also in the lookback set of the same business."""
    return active.join(lookback.select(*PAIR), PAIR, "left_semi").select(*active.columns)


def month_flags(tx: DataFrame, month: dt.date | str, min_prior: int = 1, months: int = 12) -> DataFrame:
    """Active pairs of ``month`` as (bu_id, pi_id, recurrent), from one scan.

    Reads the thirteen months involved once, counts per (bu_id, pi_id) the
    transactions in the month and in its lookback, and keeps pairs active in
    the month.  Partial aggregation makes a hot pair one row per task.
    """
    m = as_month(month)
    window = filters.in_range_months(tx, add_months(m, -months), add_months(m, 1))
    in_m = F.col("t_date") >= F.lit(utc_instant(m))
    per_pair = window.groupBy(*PAIR).agg(F.count_if(in_m).alias("n_now"), F.count_if(~in_m).alias("n_prior"))
    return per_pair.where(F.col("n_now") > 0).select(*PAIR, (F.col("n_prior") >= min_prior).alias("recurrent"))


def purchase_months(tx: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each customer of a business once, with the months from ``first`` to ``last`` in which they bought.

    The months are bits: bit i of column ``months_<k>`` is the month number ``PERIOD_BITS * k + i``.
    Any month's sets can be cut from these rows alone, without bringing a customer's
    transactions together again (see ``bought_in``).
    """
    bought = filters.in_range_months(tx, first, add_months(last, 1)).select(*PAIR, month_index(utc_month("t_date")).alias("number"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number") % PERIOD_BITS)
    blocks = range(month_number(first) // PERIOD_BITS, month_number(last) // PERIOD_BITS + 1)
    return bought.groupBy(*PAIR).agg(*[
        F.bit_or(F.when(F.floor(F.col("number") / PERIOD_BITS) == k, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"months_{k}")
        for k in blocks])


def bought_in(first: dt.date, last: dt.date) -> Column:
    """Whether a row of ``purchase_months``, which must cover these months, has a purchase from ``first`` to ``last``."""
    masks: dict[int, int] = {}
    for number in range(month_number(first), month_number(last) + 1):
        block, bit = divmod(number, PERIOD_BITS)
        masks[block] = masks.get(block, 0) | 1 << bit
    met = [F.col(f"months_{k}").bitwiseAND(F.lit(mask).cast("bigint")) != 0 for k, mask in masks.items()]
    return reduce(Column.__or__, met)


def recurrent_customers(
    tx: DataFrame, month: dt.date | str, min_prior: int = 1, months: int = 12
) -> DataFrame:
    """Active customers of ``month`` with at least ``min_prior`` lookback transactions."""
    flags = month_flags(tx, month, min_prior, months)
    return tag_month(flags.where(F.col("recurrent")), month)


def customer_sets(members: DataFrame) -> DataFrame:
    """Each business's distinct customers as one sorted list.

    This is an output shape only: the list of the largest business is as long
    as its customer count, so members are made distinct on (bu_id, pi_id)
    first and only the final fold groups by business.
    """
    return pairs(members).groupBy("bu_id").agg(F.sort_array(F.collect_list("pi_id")).alias("pi_ids"))


def all_businesses(tx: DataFrame) -> DataFrame:
    return tx.select("bu_id").distinct()


def active_businesses(tx: DataFrame, month: dt.date | str) -> DataFrame:
    """Businesses with at least one transaction in ``month``."""
    return filters.in_month(tx, month).select("bu_id").distinct()


def sample_businesses(tx: DataFrame, month: dt.date | str, n: int = 5) -> DataFrame:
    """The ``n`` smallest active business ids in byte order (a repeatable sample)."""
    return active_businesses(tx, month).orderBy("bu_id").limit(n)


def member_counts(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("bu_id").agg(F.count(F.lit(1)).alias(name))


def counts_for(businesses: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Attach a count to every listed business, 0 where it has none."""
    return businesses.join(counts, "bu_id", "left").select(
        "bu_id", F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name)
    )


def active_count(tx: DataFrame, month: dt.date | str) -> DataFrame:
    """Distinct customers in ``month`` for every known business, 0 when none."""
    return counts_for(all_businesses(tx), member_counts(active_customers(tx, month), "all_count"), "all_count")


def flag_counts(flags: DataFrame) -> DataFrame:
    """(bu_id, all_count, recur_count) from (bu_id, pi_id, recurrent) rows."""
    return flags.groupBy("bu_id").agg(
        F.count(F.lit(1)).alias("all_count"), F.count_if(F.col("recurrent")).alias("recur_count")
    )


def recurrent_count(tx: DataFrame, month: dt.date | str, min_prior: int = 1) -> DataFrame:
    """Recurrent customers in ``month`` for every known business, 0 when none."""
    counts = flag_counts(month_flags(tx, month, min_prior)).select("bu_id", "recur_count")
    return counts_for(all_businesses(tx), counts, "recur_count")


def customer_counts(tx: DataFrame, month: dt.date | str, min_prior: int = 1) -> DataFrame:
    """Active and recurrent counts of each business active in ``month``."""
    return flag_counts(month_flags(tx, month, min_prior))


def merge_members(stored: DataFrame, new_pairs: DataFrame, month: dt.date | str) -> DataFrame:
    """Union of a stored set and new pairs, each member once; nothing is removed."""
    return tag_month(stored.select(*PAIR).unionByName(new_pairs.select(*PAIR)).distinct(), month)


def merge_active(stored: DataFrame, new_pairs: DataFrame, month: dt.date | str) -> DataFrame:
    """Grow the active set with the pairs of newly arrived transactions."""
    return merge_members(stored, new_pairs, month)


def merge_recurrent(
    stored: DataFrame, new_pairs: DataFrame, lookback: DataFrame, month: dt.date | str
) -> DataFrame:
    """Grow the recurrent set with new pairs found in the lookback set."""
    return merge_members(stored, recurrent_members(new_pairs.select(*PAIR), lookback), month)


def new_members(stored: DataFrame, incoming: DataFrame, month: dt.date | str) -> DataFrame:
    """Distinct incoming pairs not yet in the stored set."""
    return tag_month(pairs(incoming).join(stored.select(*PAIR), PAIR, "left_anti"), month)


def customer_movement(tx: DataFrame, before: dt.date, months: int = 12) -> DataFrame:
    """How many customers each business wins, keeps, wins back and loses, for months before ``before``.

    A customer's months are compared with one another alone: the month before tells
    whether they are new, recurrent or returned, and the one after whether they lapse
    once the lookback has passed.  The lookback's size is the running sum of these, over
    one row for each month of a business.
    """
    idx, pair = month_index("month"), Window.partitionBy("bu_id", "pi_id").orderBy("month")
    active = tx.select("bu_id", "pi_id", "month").distinct().select(
        "bu_id", "month", (idx - F.lag(idx).over(pair)).alias("since"), (F.lead(idx).over(pair) - idx).alias("until"))
    came = active.select("bu_id", "month", F.col("since").isNull().alias("new"), (F.col("since") <= months).alias("recurrent"),
                         (F.col("since") > months).alias("returned"), F.lit(False).alias("lapsed"))
    no = F.lit(False)
    left = active.where(F.col("until").isNull() | (F.col("until") > months)).select(
        "bu_id", F.add_months("month", months).alias("month"), no.alias("new"), no.alias("recurrent"), no.alias("returned"),
        F.lit(True).alias("lapsed"))
    kinds = ["new", "recurrent", "returned", "lapsed"]
    counts = came.unionByName(left).where(F.col("month") < F.lit(before)).groupBy("bu_id", "month").agg(
        *[F.count_if(F.col(k)).alias(f"n_{k}") for k in kinds])
    earlier = Window.partitionBy("bu_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("n_new") + F.col("n_returned") - F.col("n_lapsed")
    return counts.select("bu_id", "month", F.coalesce(F.sum(change).over(earlier), F.lit(0)).alias("lookback_count"),
                         *[f"n_{k}" for k in kinds])


def by_period(customer_months: DataFrame, periods: Sequence[tuple[dt.date, dt.date]], months: int = 12) -> DataFrame:
    """Customers and recurrent customers of each business in periods of whole months.

    ``customer_months`` has a row for every month in which a customer bought from a
    business; no transactions are read.  A period is given by its first and last month.
    Recurrent customers also bought in the ``months`` before it.  The periods in which a
    customer was active, and those before which they were, are held as bits, so a customer
    of a business is one row however many periods there are.
    """
    asked = list(dict.fromkeys(periods))
    blocks = [asked[i : i + PERIOD_BITS] for i in range(0, len(asked), PERIOD_BITS)]

    def bits(met: Sequence[F.Column]) -> F.Column:
        each = [F.when(m, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, m in enumerate(met)]
        return F.bit_or(reduce(F.Column.bitwiseOR, each))

    month = F.col("month")
    active = [bits([month.between(F.lit(a), F.lit(b)) for a, b in block]).alias(f"active_{k}") for k, block in enumerate(blocks)]
    prior = [bits([(month >= F.lit(add_months(a, -months))) & (month < F.lit(a)) for a, _ in block]).alias(f"prior_{k}")
             for k, block in enumerate(blocks)]
    of_customer = customer_months.groupBy("bu_id", "pi_id").agg(*active, *prior)
    flags = F.array(*[
        F.struct(F.lit(first).alias("first_month"), F.lit(last).alias("last_month"),
                 (F.getbit(f"active_{k}", F.lit(i)) == 1).alias("active"), (F.getbit(f"prior_{k}", F.lit(i)) == 1).alias("prior"))
        for k, block in enumerate(blocks) for i, (first, last) in enumerate(block)])
    met = of_customer.select("bu_id", F.explode(F.filter(flags, lambda p: p["active"])).alias("p"))
    counts = met.groupBy("bu_id", "p.first_month", "p.last_month").agg(
        F.count(F.lit(1)).alias("all_count"), F.count_if("p.prior").alias("recur_count"))
    return counts.withColumn("rcr", F.col("recur_count") / F.col("all_count"))
