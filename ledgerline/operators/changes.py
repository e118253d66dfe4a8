"""Every change that feed records make to the transactions, with the values before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.resolve import FIELDS

CONTENT = FIELDS[1:]


def transaction_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """The changes that valid feed records make to ``current``, in the order of their arrival.

    Of records of one id that arrive at the same instant only the greatest
    (t_date, amt, bu_id, pi_id) counts.  A record that changes no value gives no row,
    so redeliveries add none.  An id's records are compared with one another only.
    """
    order = F.struct("t_date", "amt", "bu_id", "pi_id")
    arrived = updates.groupBy("id", "arrival").agg(F.max(order).alias("x")).select(
        "id", "arrival", F.struct(*[F.col(f"x.{c}").alias(c) for c in CONTENT]).alias("now"))
    stored = current.join(updates.select("id"), "id", "left_semi").select(
        "id", F.lit(None).cast("timestamp").alias("arrival"), F.struct(*CONTENT).alias("now"))
    by_arrival = Window.partitionBy("id").orderBy(F.col("arrival").asc_nulls_first())
    steps = stored.unionByName(arrived).withColumn("old", F.lag("now").over(by_arrival))
    changed = F.col("arrival").isNotNull() & (F.col("old").isNull() | (F.col("old") != F.col("now")))
    return steps.where(changed).select(
        "id", F.col("arrival").alias("changed_at"), F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        *[F.col(f"now.{c}").alias(c) for c in CONTENT], *[F.col(f"old.{c}").alias(f"old_{c}") for c in CONTENT])
