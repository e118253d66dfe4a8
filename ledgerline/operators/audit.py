"""Data-quality and capacity reports over the history log and the sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_month
from ledgerline.operators.resolve import usable


def late_arrivals(payments: DataFrame) -> DataFrame:
    """Per month: usable rows, rows received after the month closed, and their businesses."""
    rows = usable(payments).distinct().withColumn("month", utc_month("t_date"))
    next_start = F.timestamp_seconds(F.unix_date(F.add_months("month", 1)).cast("bigint") * 86400)
    late = F.col("received_at") >= next_start
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.count_distinct(F.when(late, F.col("bu_id"))).alias("n_late_businesses"),
    )


def conflicting_ids(payments: DataFrame) -> DataFrame:
    """Ids delivered with more than one distinct content (corrections).

    Versions are counted per (id, content) first, so an id repeated many times
    is collapsed on the map side before the per-id count.
    """
    per_version = usable(payments).groupBy("id", "amt", "t_date", "bu_id", "pi_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_version.groupBy("id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_id.where(F.col("n_versions") > 1)


def seed_drift(seed_pairs: DataFrame, table_pairs: DataFrame) -> DataFrame:
    """Pairs found in exactly one of the seed and the computed lookback."""
    tagged = seed_pairs.select("bu_id", "pi_id", F.lit(True).alias("s"), F.lit(False).alias("t")).unionByName(
        table_pairs.select("bu_id", "pi_id", F.lit(False).alias("s"), F.lit(True).alias("t"))
    )
    both = tagged.groupBy("bu_id", "pi_id").agg(F.bool_or("s").alias("in_seed"), F.bool_or("t").alias("in_table"))
    return both.where(F.col("in_seed") != F.col("in_table"))


def business_size_profile(tx: DataFrame) -> DataFrame:
    """Transactions, customers, active span and share of all rows per business."""
    per_pair = tx.groupBy("bu_id", "pi_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("t_date").alias("lo"), F.max("t_date").alias("hi")
    )
    per_bu = per_pair.groupBy("bu_id").agg(
        F.sum("n").alias("n_txn"),
        F.count(F.lit(1)).alias("n_customers"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    total = per_bu.agg(F.sum("n_txn")).scalar()
    return per_bu.select(
        "bu_id",
        "n_txn",
        "n_customers",
        utc_month("lo").alias("first_month"),
        utc_month("hi").alias("last_month"),
        (F.col("n_txn") / total).alias("share"),
    )
