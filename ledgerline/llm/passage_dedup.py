"""Long word passages that an earlier document has already are cut from later ones.

The search works by doubling.  Level one looks at runs of half the length: of
the half runs inside each full run, the one with the least hash stands for it.
Two equal full runs have the same one, so only documents whose half runs also
occur elsewhere can have anything to cut; about two in 27 half runs are sent.
Level two extends those half runs, and no others, to the full length, and finds
for each run the first document that has it.  Longer passages need no further
levels: all their runs are found and cut together.

Documents whose whole text an earlier one has need no search; they are found by
their digests and go whole, so large groups of copies add nothing to the levels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import stored
from ledgerline.llm.windows import mix, run_hashes, slices, sliding_min, word_hashes, word_spans

LENGTH = 50
#: The place of a cut that takes the whole text, if it is long enough to have a run.
WHOLE = -1


def _runs(texts: pa.Array, length: int):
    """Every run of ``length`` words: its text's index, its place there, its hash and its least half run."""
    half = length // 2
    data, starts, ends, first = word_spans(texts)
    halves = run_hashes(word_hashes(data, starts, ends), half).view(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    n = max(0, len(starts) - length + 1)
    whole = np.flatnonzero(text[:n] == text[length - 1:]) if n else np.zeros(0, int)
    least = sliding_min(halves, half + 1)
    text = text[whole]
    both = mix(halves[whole].view(np.uint64)) + halves[whole + half].view(np.uint64)
    return text, whole - first[text], mix(both).view(np.int64), least[whole]


def _half_runs(length: int):
    """The half runs that stand for a document's runs, each once."""

    def run(batches):
        for batch in (s for b in batches for s in slices(b)):
            text, _, _, least = _runs(batch.column("text"), length)
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
            yield pa.record_batch([*(batch.column(c).take(pa.array(text[new])) for c in ("doc_id", "copy")),
                                   pa.array(least[new])], ["doc_id", "copy", "half"])

    return run


def _full_runs(length: int):
    """The runs around half runs that more than one document has."""

    def run(batches):
        for batch in (s for b in batches for s in slices(b)):
            text, at, full, least = _runs(batch.column("text"), length)
            some = np.isin(least, np.unique(batch.column("halves").flatten().to_numpy()))
            yield pa.record_batch([*(batch.column(c).take(pa.array(text[some])) for c in ("doc_id", "copy")),
                                   pa.array(at[some].astype(np.int32)), pa.array(full[some])],
                                  ["doc_id", "copy", "at", "run"])

    return run


def _cut(length: int):
    """Take away the words under the given runs, and join the others by single spaces."""

    def run(batches):
        for batch in (s for b in batches for s in slices(b)):
            data, starts, ends, first = word_spans(batch.column("text"))
            raw = data.tobytes()
            kept, n_removed = [], []
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                a, b = first[i], first[i + 1]
                keep = np.ones(b - a, bool)
                for at in runs or ():
                    if at != WHOLE:
                        keep[at:at + length] = False
                    elif b - a >= length:
                        keep[:] = False
                s, e = starts[a:b][keep].tolist(), ends[a:b][keep].tolist()
                kept.append(b" ".join([raw[x:y] for x, y in zip(s, e)]))
                n_removed.append(b - a - len(s))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                                   pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])

    return run


def cut_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: each document without the passages of earlier ones.

    A word goes when it lies in ``length`` consecutive words that also start in
    a document with a smaller doc_id; all runs are judged on the input.  The
    words that stay are joined by single spaces.  Null, empty and blank texts
    give an empty text.  Rows without a doc_id stay whole.  Rows that repeat a
    doc_id aren't compared with each other.  ``length`` is even.
    """
    id_field = docs.schema["doc_id"]
    # Tells apart the texts of rows that share a doc_id, in few bits as every run carries it.
    copy = F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int")
    key = [id_field, T.StructField("copy", T.IntegerType())]
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("copy", copy)
    named = docs.where(F.col("doc_id").isNotNull())

    digest = ["length", "one", "two"]
    texts = named.select("doc_id", "copy", F.octet_length("text").alias("length"), F.xxhash64("text").alias("one"),
                         F.hash("text").alias("two"))
    earliest = stored(texts.groupBy(digest).agg(F.min("doc_id").alias("first")), "texts")
    copies = stored(texts.join(earliest, digest).where("doc_id > first").select("doc_id", "copy"), "copies")

    half = T.StructType([*key, T.StructField("half", T.LongType())])
    sent = stored(named.mapInArrow(_half_runs(length), half), "half-runs")
    again = stored(
        sent.groupBy("half").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("half"),
        "half-runs-again")
    found = (
        sent.join(again, "half").groupBy("doc_id", "copy").agg(F.collect_set("half").alias("halves"))
        .join(copies, ["doc_id", "copy"], "left_anti")
    )

    run = T.StructType([*key, T.StructField("at", T.IntegerType()), T.StructField("run", T.LongType())])
    runs = stored(named.join(found, ["doc_id", "copy"]).mapInArrow(_full_runs(length), run), "runs")
    first = stored(
        runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        .select("run", "first"), "first-runs")
    later = runs.join(first, "run").where("doc_id > first").select("doc_id", "copy", "at")
    whole = copies.withColumn("at", F.lit(WHOLE))
    cuts = later.unionByName(whole).groupBy("doc_id", "copy").agg(F.collect_set("at").alias("runs"))
    out = T.StructType([id_field, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("text", T.StringType())])
    return docs.join(cuts, ["doc_id", "copy"], "left").mapInArrow(_cut(length), out)
