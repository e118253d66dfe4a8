"""Joins of a very large table with the keys of a few of its rows.

A plain join on a key sends every row of both sides over the network, although most
rows of the large side meet no key.  Here the keys are first marked in a bitmap, by
hash, which every task gets.  A row whose bit is not set has no partner for certain
and stays where it is; only the others, a few of which were hit by chance, are joined.
The result is that of the plain join for any keys: with more of them than the largest
bitmap suits, more rows are joined than needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key, which leaves one row in so many that is joined by chance.
BITS_PER_KEY = 32
#: Bits of the largest bitmap: 128 MB.
MOST_BITS = 1 << 30
#: Bits in one row of the bitmap, as ``bitmap_construct_agg`` makes them.
ROW_BITS = 1 << 15


def with_hits(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` with ``hit``: false where no row of ``keys`` has the same values in ``on``."""
    bits = max(ROW_BITS, min(MOST_BITS, BITS_PER_KEY * keys.count()))
    place = F.pmod(F.xxhash64(*on), F.lit(bits))
    marked = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / ROW_BITS).alias("bitmap_row")).agg(
        F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("bitmap"))
    placed = rows.withColumn("place", place).withColumn("bitmap_row", F.floor(F.col("place") / ROW_BITS))
    bit = F.col("place") % ROW_BITS
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(marked), "bitmap_row", "left").select(*rows.columns, hit.alias("hit"))


def having(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows whose values in ``on`` are among ``keys``."""
    return with_hits(rows, keys, on).where("hit").drop("hit").join(keys.select(*on), list(on), "left_semi").select(*rows.columns)


def lacking(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows whose values in ``on`` are not among ``keys``."""
    marked = with_hits(rows, keys, on)
    joined = marked.where("hit").join(keys.select(*on), list(on), "left_anti")
    return marked.where(~F.col("hit")).unionByName(joined).select(*rows.columns)
