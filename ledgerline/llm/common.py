"""Small helpers shared by the text operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.workspace import new_workspace

#: A word is a run of characters other than ASCII white space.
WORD_GAP = r"[ \t-\r]+"
WORD = re.compile(r"[^ \t-\r]+")


def words(text: Column) -> Column:
    """Array of the words of a text; empty for null, empty and blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    For results that several later steps read: they are computed once, the
    lineage ends there, and a lost executor costs only its own tasks.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
