"""Judge URLs by a list of explicit rules, and others by token rules mined from labelled pages.

Frequent-pattern mining finds combinations of URL tokens (parts of the host,
path segments, names of query fields) that go along with pages labelled bad.  Of
these only rules with enough support and confidence count.  They are matched by
an inverted index: each rule is filed under its rarest token, so a URL is
compared with the few rules filed under the tokens it has.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import ascii_lower, stored

#: A mined rule holds for this share of the labelled pages at least,
MIN_SUPPORT = 0.002
#: for this many of them at least,
MIN_PAGES = 10
#: and this share of the pages that have its tokens are bad.
MIN_CONFIDENCE = 0.8
BAD = "label:bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for null and without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def explicit_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> Column:
    """The longest of the ``(verdict, host, path)`` rules that fits, as a struct; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
               F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct parts of a URL, each marked with where it stands."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)

    def marked(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))

    return F.array_distinct(F.concat(
        marked("host:", F.split(host, r"\.")), marked("path:", F.split(F.lower(path), "/")),
        marked("query:", F.regexp_extract_all(query, F.lit(r"([^&=]+)(?:=[^&]*)?"), F.lit(1)))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``(tokens, confidence, support)`` of the token combinations that mark bad pages.

    ``labelled`` has ``tokens`` and a boolean ``bad``.  Without enough bad pages
    there are no rules.
    """
    baskets = labelled.where(F.size("tokens") > 0).select(
        F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    baskets = stored(baskets, "url-baskets")
    n = baskets.count()
    support = max(MIN_SUPPORT, MIN_PAGES / max(n, MIN_PAGES))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where((F.size("consequent") == 1) & (F.col("consequent")[0] == BAD))
    return rules.select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values, of rows with ``tokens``, that have all tokens of some rule."""
    tokens = stored(urls.select("url", "tokens").distinct(), "url-tokens")
    terms = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    filed = (
        rules.select("tokens", F.explode("tokens").alias("token")).join(terms, "token")
        .groupBy("tokens").agg(F.min(F.struct("n", "token"))["token"].alias("token"))
        .withColumnRenamed("tokens", "needed")
    )
    met = tokens.select("url", "tokens", F.explode("tokens").alias("token")).join(stored(filed, "url-rules"), "token")
    return met.where(F.size(F.array_except("needed", "tokens")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row for each input row.

    ``rules`` are ``(allow or block, host, path)``; one fits its host and all
    subdomains when the URL's path starts with the rule's, and the longest wins.
    URLs without one are blocked if a mined rule matches, else allowed.
    ``labels`` has ``page_id`` and ``bad``; null counts as not labelled, and a
    page labelled both ways as bad.  Null and malformed URLs have an empty host
    and path and are allowed.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = parts.select("*", explicit_rule(F.col("host"), F.col("path"), rules).alias("found"),
                          url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    known = labels.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(judged.join(known, "page_id").select("tokens", "bad"))
    blocked = stored(match_rules(judged.where("found is null and url is not null"), mined), "blocked-urls")
    out = judged.join(blocked.select(F.col("url").alias("_url"), F.lit("block").alias("mined")),
                      F.col("url") == F.col("_url"), "left")
    return out.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                      F.coalesce("found.verdict", "mined", F.lit("allow")).alias("verdict"))
