"""Find texts that are a known licence or licence notice, by a digest of their canonical form.

The canonical form has no case, punctuation, title, copyright lines, list marks or
line breaks, and one spelling of each word, so that copies of a licence agree
whatever their layout.  Whole documents are looked up, and also their paragraphs and lines, as
a notice often stands above or below other text.  The lookup is a hash join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every known text must hold one of these; only texts that do are brought to canonical form.
MARKER = r"(?i)licen[cs]|copyright|permission|rights\s+reserved|warrant|public domain"
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\s*(?:\(c\)|©|:|<|\[|\d)|\(c\)|©)[^\n]*" \
    r"(?:\n[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*)?$"
#: A first line such as "The MIT License (MIT)"; a sentence that grants a licence is none.
TITLE = r"\A[^\p{L}\p{N}]*(?:(?!under\b|see\b|this\b|by\b|with\b)[\p{L}\p{N}.-]+[ \t]+){1,5}licen[cs]e" \
    r"(?:[ \t,]*version[ \t]*\d[\d.]*)?(?:[ \t]*\([^()\n]{1,20}\))?[^\p{L}\p{N}\n]*\n"
#: "1.", "(b)" or "iv)" at the start of a line.
LIST_MARK = r"(?m)^[^\p{L}\p{N}\n]*(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s"

SCOPES = ["document", "paragraph", "line"]

#: Spellings that count as equal: the first is replaced by the second, as whole words.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "per cent": "percent",
    "recognised": "recognized",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}


def canonical(text: Column) -> Column:
    """The form in which copies of a licence are equal; empty if nothing is left."""
    text = F.lower(text)
    for part in (COPYRIGHT_LINE, TITLE, LIST_MARK):
        text = F.regexp_replace(text, part, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for old, new in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{old}\b", new)
    return text


def known_digests(spark: SparkSession, known: Mapping[str, str], digests: Mapping[str, str] | None = None) -> DataFrame:
    """``(digest, license_id)`` of the known texts and of ``digests``; equal ones share the least id."""

    def rows(values: Mapping[str, str], name: str) -> DataFrame:
        return spark.range(1).select(F.explode(F.create_map(*[F.lit(x) for pair in values.items() for x in pair])).alias("license_id", name))

    texts = rows(known, "known")
    if texts.where(~F.col("known").rlike(MARKER)).count():
        raise ValueError("a known text without any of the marker words would never be found")
    forms = texts.select("license_id", F.sha2(canonical(F.col("known")), 256).alias("digest"))
    if digests:
        forms = forms.unionByName(rows(digests, "digest"))
    return forms.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def find_licenses(docs: DataFrame, known: Mapping[str, str], digests: Mapping[str, str] | None = None) -> DataFrame:
    """``(doc_id, scope, license_id, digest, n)``: the known texts in each document.

    ``known`` has the texts by id, and ``digests`` the digests of the canonical forms
    of others.  ``scope`` tells whether the licence is the whole ``document``, a ``paragraph``
    between blank lines, or a ``line``; the widest that fits is given, and ``n``
    is how often it occurs there.  Documents without a match, and null and empty
    texts, have no row.  Rows that share a doc_id are taken together.
    """
    text = F.col("text").cast("string")

    def units(width: int, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x.rlike(MARKER)),
                           lambda x: F.struct(F.lit(width).alias("width"), x.alias("part")))

    marked = docs.select("doc_id", text.alias("text")).where(text.rlike(MARKER))
    parts = marked.select("doc_id", F.inline(F.concat(
        units(0, F.array("text")),
        units(1, F.split("text", r"\n[ \t-\r]*\n")),
        units(2, F.split("text", "\n")),
    )))
    looked_up = parts.select("doc_id", "width", F.sha2(canonical(F.col("part")), 256).alias("digest"))
    found = looked_up.join(known_digests(docs.sparkSession, known, digests), "digest")
    counts = found.groupBy("doc_id", "license_id", "digest", "width").agg(F.count(F.lit(1)).alias("n"))
    widest = counts.groupBy("doc_id", "license_id", "digest").agg(F.min(F.struct("width", "n")).alias("x"))
    scope = F.element_at(F.array(*map(F.lit, SCOPES)), F.col("x.width") + 1).alias("scope")
    return widest.select("doc_id", scope, "license_id", "digest", "x.n")
