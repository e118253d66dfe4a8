"""Quality rules on single texts, and on the lines that a site's documents share.

Everything is a built-in expression.  The statistics of a text need no exchange.
Lines travel as one row for each different line of a document, as a hash, and
are counted before the exchange, so a line that every document of a site has is
no larger a group than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import words

WORD_PATTERN = r"[^ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: A line is boilerplate of its site when more than this many documents have it,
MIN_LINE_DOCS = 20
#: and more than this share of the site's documents.
LINE_DOC_SHARE = 0.05
#: A document is depleted with fewer words than this outside such lines,
MIN_WORDS = 10
#: or a smaller share of its words.
MIN_WORD_SHARE = 0.2


def _windows(text_words: Column) -> Column:
    """A hash of each run of five words; null with fewer than two runs."""
    n = F.size(text_words) - WINDOW + 1
    return F.when(n > 1, F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.xxhash64(*[F.get(text_words, i + k) for k in range(WINDOW)]),
    ))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``_hashes``, a text's windows, by the number of words in windows that occur again.

    Each step has a projection of its own: an array that a lambda looks into must
    be a column, or it would be built anew for every element.
    """
    some = F.size("_hashes") > F.size(F.array_distinct("_hashes"))
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(some, placed)).drop("_hashes")

    def again(x, j):
        return F.get("_placed", j - 1)["h"].eqNullSafe(x["h"]) | F.get("_placed", j + 1)["h"].eqNullSafe(x["h"])

    at = F.sort_array(F.transform(F.filter("_placed", again), lambda x: x["i"]))
    df = df.withColumn("_at", at).drop("_placed")
    # Each window adds the words that the one before it has not covered.
    steps = F.transform("_at", lambda x, j: F.least(F.lit(WINDOW), x - F.coalesce(F.get("_at", j - 1), F.lit(-WINDOW))))
    total = F.aggregate(steps, F.lit(0), lambda sum_, x: sum_ + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_at")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word statistics of every text, one row for each input row; null counts as empty.

    ``doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN))
    first = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), words(text).alias("_words"), lines.alias("_lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )
    second = first.select(
        "doc_id", "text_hash", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("_words")).alias("_hashes"),
    )
    return _repeated_words(second)


def _site(column: str) -> Column:
    """A site's name as one number; documents without a site form a site of their own."""
    return F.xxhash64(F.col(column).isNull(), F.col(column).cast("string"))


def normal_line(line: Column) -> Column:
    """A line without case, digits' values and spacing."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), r"[ \t-\r]+", " "))


def shared_line_words(docs: DataFrame) -> DataFrame:
    """Words of each document in lines that are boilerplate of its site: ``doc_id, text_hash, n_shared``.

    Documents without such lines are left out.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = docs.select(
        "doc_id", _site("source").alias("site"), F.xxhash64(text).alias("text_hash"),
        F.explode(F.split(text, "\n")).alias("line"),
    ).select("doc_id", "site", "text_hash", F.regexp_count("line", F.lit(WORD_PATTERN)).alias("n"),
             F.xxhash64("site", normal_line(F.col("line"))).alias("line")).where("n > 0")
    per_doc = lines.groupBy("doc_id", "text_hash", "site", "line").agg(F.sum("n").alias("n"))
    sites = docs.groupBy(_site("source").alias("site")).agg(F.count(F.lit(1)).alias("site_docs"))
    common = (
        per_doc.groupBy("site", "line").agg(F.count(F.lit(1)).alias("line_docs"))
        .where(F.col("line_docs") > MIN_LINE_DOCS)
        .join(sites, "site").where(F.col("line_docs") > LINE_DOC_SHARE * F.col("site_docs"))
        .select("line")
    )
    return per_doc.join(common, "line").groupBy("doc_id", "text_hash").agg(F.sum("n").alias("n_shared"))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Statistics of every text and whether it passes, one row for each input row.

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    runs.  ``kept`` is false then, and for documents that are depleted once the
    boilerplate lines of their site are taken away (``n_shared`` words).
    Rows that repeat a document are judged alike and count as one for lines.
    """
    shared = shared_line_words(docs).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    both = text_statistics(docs).join(
        shared, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    n_shared = F.coalesce("n_shared", F.lit(0))
    left = F.col("n_words") - n_shared
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = (n_shared > 0) & ((left < MIN_WORDS) | (left < MIN_WORD_SHARE * F.col("n_words")))
    return both.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), n_shared.alias("n_shared"),
    )
