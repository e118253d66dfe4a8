"""Stored customer sets: ``<root>/<set_name>/month=YYYY-MM-01/`` of (bu_id, pi_id).

The live month's lookback, active and recurrent sets are kept per month, so a
rerun or a backfill of one month never touches another.  Members are rows;
adding members appends only pairs not yet stored (an anti join), so adding
the same input twice changes nothing, and a retried append cannot duplicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import as_month
from ledgerline.plans.files import exists
from ledgerline.plans.workspace import shared_root

SET_NAMES = ["lookback", "active", "recurrent"]
MEMBER_SCHEMA = T.StructType([T.StructField("bu_id", T.StringType()), T.StructField("pi_id", T.StringType())])


def month_path(root: str, set_name: str, month: dt.date | str) -> str:
    return f"{root}/{set_name}/month={as_month(month).isoformat()}"


def read_set(spark: SparkSession, root: str, set_name: str, month: dt.date | str) -> DataFrame:
    """Members of one stored set and month as (month, bu_id, pi_id); empty when never written."""
    m = as_month(month)
    path = month_path(root, set_name, m)
    if exists(spark, path):
        members = spark.read.schema(MEMBER_SCHEMA).parquet(path).distinct()
    else:
        members = spark.createDataFrame([], MEMBER_SCHEMA)
    return members.select(F.lit(m).alias("month"), "bu_id", "pi_id")


def replace_members(spark: SparkSession, root: str, set_name: str, month: dt.date | str,
                    members: DataFrame, unique: bool = False) -> None:
    """Clear one month of a set and refill it; other months stay as they are.

    ``members`` must not be computed from the same month of the same set,
    because the folder it reads is the one being replaced.  Pass ``unique``
    when the rows are already one per pair, to skip the de-duplication.
    """
    out = members.select("bu_id", "pi_id")
    if not unique:
        out = out.distinct()
    out.write.mode("overwrite").parquet(month_path(root, set_name, month))


def add_members(spark: SparkSession, root: str, set_name: str, month: dt.date | str,
                incoming: DataFrame, return_new: bool = False) -> DataFrame | None:
    """Append the incoming pairs that are not members yet.

    One job reads the stored members, anti-joins and appends: the files to
    read are fixed when the job is planned, so its own output is not read
    back.  A retried run finds the pairs appended before and adds nothing.
    With ``return_new`` the appended members are first checkpointed and
    returned.
    """
    m = as_month(month)
    stored = read_set(spark, root, set_name, m)
    new = incoming.select("bu_id", "pi_id").distinct().join(
        stored.select("bu_id", "pi_id"), ["bu_id", "pi_id"], "left_anti"
    )
    if return_new:
        shared_root(spark)
        new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(month_path(root, set_name, m))
    return new.select(F.lit(m).alias("month"), "bu_id", "pi_id") if return_new else None


def read_sets(spark: SparkSession, root: str, month: dt.date | str, names: list[str] | None = None) -> DataFrame:
    """Several sets of one month as (set_name, month, bu_id, pi_id)."""
    out = None
    for name in names or SET_NAMES:
        part = read_set(spark, root, name, month).select(F.lit(name).alias("set_name"), "month", "bu_id", "pi_id")
        out = part if out is None else out.unionByName(part)
    return out
