"""One very large text file of transactions, read in splits with exact line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a text file; lines count from 1 and only a line feed ends one.

    Spark reads the file in splits.  Lines are counted in each split, and a running
    sum over the splits (one row for each) gives the number of the first line of each.
    The result doesn't depend on where the file is split.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"))  # consecutive within a split
    splits = lines.groupBy("split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("split", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, "split").select((F.col("place") + F.col("shift")).alias("line_no"), "line")
