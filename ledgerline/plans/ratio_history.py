"""Stored ratio history: ``<root>/month=YYYY-MM-01/`` of (bu_id, all_count, recur_count, rcr).

One row per business and closed month.  Writing a month replaces that month's
partition only; a backfill replaces the whole history.  Inputs are always
computed from transactions, never from the history being replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import as_month
from ledgerline.operators.ratios import SERIES_COLUMNS
from ledgerline.plans.files import exists, list_dirs

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("bu_id", T.StringType()),
        T.StructField("all_count", T.LongType()),
        T.StructField("recur_count", T.LongType()),
        T.StructField("rcr", T.DoubleType()),
        T.StructField("month", T.DateType()),
    ]
)


def _by_month(rows: DataFrame) -> DataFrame:
    """Cluster rows by month so each month partition is written by one task.

    The history holds at most one row per business and month, so a month fits
    one task; hashing on the month needs no sampling pass, unlike a range
    partitioning.
    """
    return rows.repartition("month").sortWithinPartitions("month", "bu_id")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    if not exists(spark, root):
        return spark.createDataFrame([], HISTORY_SCHEMA).select(*SERIES_COLUMNS)
    return spark.read.schema(HISTORY_SCHEMA).parquet(root).select(*SERIES_COLUMNS)


def read_business(spark: SparkSession, root: str, businesses: DataFrame) -> DataFrame:
    """Every stored month of the given businesses."""
    return read_history(spark, root).join(businesses.select("bu_id"), "bu_id", "left_semi")


def write_month(spark: SparkSession, root: str, month: dt.date | str, rows: DataFrame) -> None:
    """Replace one month of the history with ``rows`` (any month column is ignored)."""
    m = as_month(month)
    out = rows.where(F.col("month") == F.lit(m)) if "month" in rows.columns else rows
    out.select("bu_id", "all_count", "recur_count", "rcr").write.mode("overwrite").parquet(
        f"{root}/month={m.isoformat()}"
    )


def write_months(spark: SparkSession, root: str, months: list[dt.date], rows: DataFrame) -> None:
    """Replace several months at once; stored months without new rows become empty."""
    wanted = [as_month(m) for m in months]
    out = rows.where(F.col("month").isin(wanted)).select("bu_id", "all_count", "recur_count", "rcr", "month")
    _by_month(out).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(root)
    present = {r["month"] for r in out.select("month").distinct().collect()}
    stored = set(list_dirs(spark, root))
    for m in wanted:
        if m not in present and f"month={m.isoformat()}" in stored:
            spark.createDataFrame([], HISTORY_SCHEMA).drop("month").write.mode("overwrite").parquet(
                f"{root}/month={m.isoformat()}"
            )


def replace_history(root: str, rows: DataFrame) -> None:
    """Replace the whole history (a backfill); a rerun gives the same table."""
    out = rows.select("bu_id", "all_count", "recur_count", "rcr", "month")
    _by_month(out).write.mode("overwrite").partitionBy("month").parquet(root)
