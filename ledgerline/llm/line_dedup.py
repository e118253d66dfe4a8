"""Runs of lines that occurred before are cut, found by winnowing line hashes.

A run is three neighbouring lines, or one or two that have ``MIN_WORDS`` words.
Each pair of neighbouring lines has a hash.  Of the pairs inside every run of
``RUN`` lines the least is the run's fingerprint, so two equal runs always share
one, wherever they stand, while far fewer fingerprints than lines are compared.
Shorter runs are their own fingerprints.  Runs that consist of shorter ones are
left out, as those cut the same lines.
Fingerprints that occur more than once are joined to their positions; around
each, the match extends both ways over all runs that the fingerprint stands for.
A run is told by its own hash, and its first occurrence in order of document and
line stays.  Longer matches are covered by their overlapping runs.

All steps are built-in expressions, and a run's first occurrence is an aggregated
minimum, so a passage shared by very many documents needs no large group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Lines in a run,
RUN = 3
#: unless fewer lines have this many words.
MIN_WORDS = 8
WORD_PATTERN = r"[^ \t-\r]+"


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, fingerprint, runs``; each run with its hash, first line and all its lines' places."""
    lines = F.filter(
        F.transform(F.split(_text(), "\n"), lambda x, i: F.struct(
            i.alias("i"), F.xxhash64(F.trim(x)).alias("h"), F.regexp_count(x, F.lit(WORD_PATTERN)).alias("words"))),
        lambda x: x["words"] > 0)
    df = docs.select("doc_id", F.xxhash64(_text()).alias("text_hash"), lines.alias("lines"))
    df = df.where(F.size("lines") > 0)
    # The last line has no neighbour, and no run looks at its pair.
    pairs = F.transform("lines", lambda x, i: F.xxhash64(x["h"], F.get("lines", i + 1)["h"]))
    df = df.select("doc_id", "text_hash", "lines", pairs.alias("pairs"))

    def long(i: Column, n: int) -> Column:
        """Whether the ``n`` lines from ``i`` have enough words to be a run."""
        return sum((F.get("lines", i + k)["words"] for k in range(n)), F.lit(0)) >= MIN_WORDS

    def runs(n: int, wanted: Callable[[Column], Column]) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i + n <= F.size("lines")) & wanted(i))

        def run(i: Column) -> Column:
            whole = F.xxhash64(*[F.get("lines", i + k)["h"] for k in range(n)])
            return F.struct(
                (F.array_min(F.slice("pairs", i + 1, RUN - 1)) if n == RUN else whole).alias("fingerprint"),
                whole.alias("run"), F.array(*[F.get("lines", i + k)["i"] for k in range(n)]).alias("places"))

        return F.transform(starts, run)

    return df.select("doc_id", "text_hash", F.inline(F.concat(
        runs(1, lambda i: long(i, 1)),
        runs(2, lambda i: long(i, 2) & ~(long(i, 1) & long(i + 1, 1))),
        runs(RUN, lambda i: ~(long(i, 2) & long(i + 1, 2))),
    )))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, cut)``: the places, from 0, of lines to cut, for documents that have any."""
    marks = stored(_fingerprints(docs.where(F.col("doc_id").isNotNull())), "line-runs")
    again = stored(marks.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint"),
                   "line-fingerprints")
    met = stored(marks.join(again, "fingerprint"), "line-matches")
    place = F.struct("doc_id", F.get("places", F.lit(0)).alias("line"))
    first = stored(met.groupBy("run").agg(F.min(place).alias("first")), "line-firsts")
    later = met.join(first, "run").where(place > F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("cut"))


def cut_repeated_lines(docs: DataFrame, count: str | None = None) -> DataFrame:
    """All rows and columns of ``docs``, the text without runs of lines that occurred before.

    A line goes when it lies in three neighbouring lines, or in one or two with
    eight words, that all occur in the same order in a document with a smaller
    doc_id, or further up in its own.
    Lines are compared without the spaces around them, and lines without words
    are passed over and stay.  Texts with nothing to cut, null among them, and
    rows without a doc_id stay as they are.  Repeated rows count as one document.
    ``count`` names a column to add with the number of lines cut.
    """
    cuts = repeated_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                                       F.col("cut").alias("_cut"))
    both = docs.join(cuts, (docs["doc_id"] == F.col("_id")) & (F.xxhash64(_text()) == F.col("_hash")), "left")
    both = both.withColumn("_lines", F.when(F.col("_cut").isNotNull(), F.split("text", "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_cut")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n"))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != count]
    if count:
        columns.append(F.coalesce(F.size("_cut"), F.lit(0)).alias(count))
    return both.select(*columns)
