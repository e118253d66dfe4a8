"""Document quality from what a text says, and from how the rest of its site is.

A text gives evidence: the words, beginnings of words and traits of style it has,
weighted by a logistic regression on labelled documents.  A site and its
sections give a prior: their share of bad documents, as the evidence sees it.
Small sections lean on their site, and small sites on the whole corpus, by as much
as sections and sites are found to differ (hierarchical empirical Bayes).

Two faults are told apart, low quality and toxicity.  A document is rejected when
either is more likely than not.

The weights are fitted on at most ``FIT_ROWS`` labelled documents, drawn by a hash
of their ids, and at most ``MAX_FEATURES`` features are kept, so both fit any task.
Priors use every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import stored
from ledgerline.llm.windows import SPACES, slices

FIT_ROWS = 20_000
MAX_FEATURES = 5_000
#: A task passes its counts on when it holds those of more features.
HELD_FEATURES = 200_000
#: A feature may count when its share among bad documents differs by this many standard errors.
MIN_Z = 4.0
#: Weights are held near zero as by so many documents that speak against them.
PENALTY = 0.1
#: Evidence beyond this, on the scale of log odds, is cut.
MAX_EVIDENCE = 12.0
#: Priors stay this far from 0 and 1.
LEAST_PRIOR = 1e-4
ALWAYS = "(any text)"
FAULTS = ["low_quality", "toxic"]
WORD = re.compile(r"\w+")

UPPER, MARKS = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
MARKS[list(b"#*$%&|<>!{}[]=_~^")] = True


def _style(texts: pa.Array) -> np.ndarray:
    """Tenths of each text's bytes, white space aside, that are capitals and that are marks."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    counts = []
    for table in (UPPER, MARKS, ~SPACES):
        total = np.concatenate([[0], np.cumsum(table[data[edges[0]:edges[-1]]], dtype=np.int64)])
        counts.append(total[edges[1:] - edges[0]] - total[edges[:-1] - edges[0]])
    return np.ceil(10 * np.array(counts[:2]) / np.maximum(counts[2], 1)).astype(int)


def features(texts: pa.Array) -> Iterator[set[str]]:
    """The distinct words of each text, without case, and its traits of style.

    One text at a time, as the words of many would fill a worker's memory.
    """
    upper, marks = _style(texts).tolist()
    for text, u, m in zip(texts.to_pylist(), upper, marks):
        words = WORD.findall((text or "").lower())
        found = set(words)
        variety = min(10, -(-10 * len(found) // len(words))) if words else 0
        again = -(-10 * sum(map(eq, words, words[1:])) // len(words)) if words else 0
        found.update([w[:5] + "*" for w in found if len(w) > 5], [w[:4] + "*" for w in found if len(w) > 4])
        found.update((ALWAYS, f"capitals {u}", f"marks {m}", f"variety {variety} of 2^{len(words).bit_length()}", f"stutter {again}"))
        yield found


def _count(batches):
    """How many documents have each feature, and how many of those have each fault."""
    def counted(totals: list[Counter]) -> Iterator[pa.RecordBatch]:
        names = list(totals[0])
        for i in range(0, len(names), 100_000):
            part = names[i:i + 100_000]
            yield pa.record_batch([pa.array(part), *(pa.array([t[x] for x in part], pa.int64()) for t in totals)],
                                  ["feature", "n", *FAULTS])

    totals = [Counter() for _ in range(1 + len(FAULTS))]
    for batch in (s for b in batches for s in slices(b)):
        flags = [batch.column(f).to_pylist() for f in FAULTS]
        for found, *faults in zip(features(batch.column("text")), *flags):
            totals[0].update(found)
            for total, fault in zip(totals[1:], faults):
                if fault:
                    total.update(found)
        if len(totals[0]) > HELD_FEATURES:
            yield from counted(totals)
            totals = [Counter() for _ in totals]
    yield from counted(totals)


def _regress(rows: list[list[int]], bad: np.ndarray, n_features: int) -> np.ndarray:
    """Weights of a penalised logistic regression on sets of features; the first is the intercept."""
    feature = np.fromiter((i for r in rows for i in r), int)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights, speed, size = np.zeros(n_features), np.zeros(n_features), np.bincount(feature, minlength=n_features)
    penalty = np.full(n_features, PENALTY)
    penalty[0] = 0
    longest = np.bincount(row, minlength=len(rows)).max()
    step = 1 / (0.25 * size * min(longest, 30) + penalty + 1)  # each weight by how many texts bear on it
    for _ in range(500):
        ahead = weights + 0.9 * speed
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, ahead[feature], len(rows)), -30, 30)))
        gradient = np.bincount(feature, (p - bad)[row], n_features) + penalty * ahead
        new = ahead - step * gradient
        speed, weights = new - weights, new
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> dict[str, dict[str, float]]:
    """For each fault the weight of every telling feature; their sum is the evidence, as log odds.

    ``labels`` has ``doc_id`` and a boolean for each fault, null where unknown.
    Copies among the labelled documents count once.  Without labels of both
    kinds a fault has no weights.
    """
    known = labels.where(" and ".join(f"{x} is not null" for x in ["doc_id", *FAULTS]))
    sample = known.select("doc_id", *FAULTS).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    rows = stored(rows.select("text", *FAULTS), "labelled-texts").dropDuplicates(["text"])
    long = T.LongType()
    counts = rows.mapInArrow(_count, T.StructType(
        [T.StructField("feature", T.StringType()), *(T.StructField(x, long) for x in ["n", *FAULTS])]))
    counts = stored(counts.groupBy("feature").agg(*(F.sum(x).alias(x) for x in ["n", *FAULTS])), "feature-counts")
    size = rows.agg(F.count(F.lit(1)), *(F.count_if(x) for x in FAULTS)).first()
    telling: dict[str, dict[str, int]] = {}
    for fault, n_bad in zip(FAULTS, size[1:]):
        if 0 < n_bad < size[0]:
            share = n_bad / size[0]
            z = (F.col(fault) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
            best = counts.where((F.abs(z) >= MIN_Z) & (F.col("feature") != ALWAYS))
            best = best.orderBy(F.abs(z).desc(), "feature").limit(MAX_FEATURES).collect()
            telling[fault] = {name: i for i, name in enumerate([ALWAYS, *(r["feature"] for r in best)])}

    def select(batches):
        for batch in (s for b in batches for s in slices(b)):
            index = [telling.get(f, {}) for f in FAULTS]
            found = [[sorted(map(i.get, i.keys() & x)) for i in index] for x in features(batch.column("text"))]
            yield pa.record_batch(
                [*(batch.column(f) for f in FAULTS), *(pa.array(x, pa.list_(pa.int32())) for x in zip(*found))],
                [*FAULTS, *(f"of_{f}" for f in FAULTS)])

    flags = [T.StructField(f, T.BooleanType()) for f in FAULTS]
    sets = [T.StructField(f"of_{f}", T.ArrayType(T.IntegerType())) for f in FAULTS]
    chosen = rows.mapInArrow(select, T.StructType(flags + sets)).collect() if telling else []  # FIT_ROWS at most
    weights: dict[str, dict[str, float]] = {f: {} for f in FAULTS}
    for fault, index in telling.items():
        bad = np.array([r[fault] for r in chosen], float)
        found = _regress([r[f"of_{fault}"] for r in chosen], bad, len(index))
        found[0] -= log(bad.mean() / (1 - bad.mean()))  # the share of bad documents is the prior's part
        weights[fault] = dict(zip(index, found.tolist()))
    return weights


def evidence(docs: DataFrame, weights: dict[str, dict[str, float]]) -> DataFrame:
    """``doc_id, text_hash, site, section`` and each fault's evidence, one row for each input row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # at most MAX_FEATURES for each fault

    def run(batches):
        for batch in (s for b in batches for s in slices(b)):
            known = [shared.value[f] for f in FAULTS]
            sums = zip(*[[sum(map(w.get, w.keys() & x)) for w in known] for x in features(batch.column("text"))])
            keep = batch.select(["doc_id", "text_hash", "site", "section"])
            yield pa.record_batch([*keep.columns, *(np.clip(np.array(x, float), -MAX_EVIDENCE, MAX_EVIDENCE) for x in sums)],
                                  [*keep.schema.names, *FAULTS])

    text = F.col("text").cast("string")
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.col("source").cast("string").alias("site"),
                       F.col("lang").cast("string").alias("section"), text.alias("text"))
    fields = [f for f in rows.schema.fields if f.name != "text"]
    return rows.mapInArrow(run, T.StructType([*fields, *(T.StructField(x, T.DoubleType()) for x in FAULTS)]))


def _strength(groups: DataFrame, parent: str) -> float:
    """How many documents a group's parent counts for, from how much groups differ (method of moments)."""
    mean = F.col("bad") / F.col("n")
    spread = F.sum(F.col("n") * (mean - F.col(parent)) ** 2)
    noise = F.sum(F.col(parent) * (1 - F.col(parent)))
    row = groups.agg(spread.alias("s"), noise.alias("v"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
                     F.sum(F.col("n") * F.col(parent) * (1 - F.col(parent))).alias("p")).first()
    between = max((row["s"] or 0) - (row["v"] or 0), 0.0) / (row["n"] or 1)
    within = (row["p"] or 0) / (row["n"] or 1)
    return min(within / between, 1e6) if between > 0 else 1e6


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, low_quality, toxic, kept)``, the probability of each fault, one row for each input row.

    ``source`` is a document's site and ``lang`` the section of it; null is a
    site or section of its own.  Null and empty texts are judged by their traits
    and their site.  Labels of unknown documents have no effect.
    """
    weights = fit(docs, labels)
    rows = stored(evidence(docs, weights), "evidence")
    # Labels of bad documents alone tell nothing about others, so they don't count against them.
    share = {f: min(max((labels.where(f).count() + 1) / (labels.where(f"{f} is not null").count() + 2), LEAST_PRIOR),
                    1 - LEAST_PRIOR if weights[f] else 0.5) for f in FAULTS}
    for fault in FAULTS:
        base = log(share[fault] / (1 - share[fault]))
        seen = 1 / (1 + F.exp(-(F.col(fault) + base)))
        sections = stored(rows.groupBy("site", "section").agg(F.sum(seen).alias("bad"), F.count(F.lit(1)).alias("n")),
                          f"{fault}-sections")
        sites = sections.groupBy("site").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        total = sites.agg(F.sum("bad") / F.sum("n")).first()[0]
        whole = min(max(total if total is not None else share[fault], LEAST_PRIOR), 1 - LEAST_PRIOR)
        sites = sites.withColumn("whole", F.lit(whole))
        m = _strength(sites, "whole")
        sites = sites.select(F.col("site").alias("_site"), ((F.col("bad") + m * whole) / (F.col("n") + m)).alias("of_site"))
        both = sections.join(sites, F.col("site").eqNullSafe(F.col("_site")))
        m = _strength(both, "of_site")
        prior = both.select("_site", F.col("section").alias("_section"),
                            ((F.col("bad") + m * F.col("of_site")) / (F.col("n") + m)).alias("prior"))
        # Few rows, one for each section of a site; Spark broadcasts them only where they are small.
        rows = rows.join(stored(prior, f"{fault}-priors"), F.col("site").eqNullSafe(F.col("_site"))
                         & F.col("section").eqNullSafe(F.col("_section")), "left")
        limited = F.least(F.greatest("prior", F.lit(LEAST_PRIOR)), F.lit(1 - LEAST_PRIOR))
        odds = F.col(fault) + _logit(limited)
        rows = rows.withColumn(fault, 1 / (1 + F.exp(-odds))).drop("_site", "_section", "prior")
    kept = F.greatest(*FAULTS) <= 0.5
    return rows.select("doc_id", "text_hash", *FAULTS, kept.alias("kept"))
