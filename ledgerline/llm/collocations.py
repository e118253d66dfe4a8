"""The strongest phrases of each language, grown best first.

A phrase of two to four words scores 2,000,000 * a / (l + r), where a is how often
it occurs and l and r how often the two parts occur that its worst cut gives.  A part
occurs at least as often as the whole, so the counts of a phrase's first words
bound the score of everything that begins with them, and those of its last words
the score of everything that ends so.

Words and pairs are counted first.  A cut score is then set for each language, at
which its pairs alone give ``START`` phrases, and only phrases whose bounds reach it
are grown by a third and a fourth word.  If enough phrases survive above the cut, no
phrase that wasn't grown can be among the first; otherwise the language is searched
again with a lower cut, down to all phrases.

A phrase is a list of 64-bit hashes of its words and language; texts are looked up
for the phrases returned.  Which phrases to grow is told to the tasks by a bit
filter of fixed size: a false match only has a phrase counted in vain.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.windows import FACTOR, SPACES, mix, slices, word_hashes, word_spans

#: Least number of occurrences of a phrase.
LEAST = 30
#: A phrase goes if a longer one that holds it has so many per cent of its occurrences.
HELD = 80
#: Pairs of a language above the first cut, for each phrase wanted.
START = 3
#: Bits of the filter, and of one of the parts in which it is built.
FILTER, PART = 1 << 26, 1 << 16
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\v\f\r"]] = True
GAPS = SPACES | BREAKS


def key(words: list[np.ndarray]) -> np.ndarray:
    """One hash for phrases given as a column of hashes for each word."""
    out = words[0]
    for word in words[1:]:
        out = mix(out * FACTOR + word)
    return out


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _read(batch: pa.RecordBatch):
    """The words of some texts: bytes, starts, ends, hashes with the language, and which text and piece they are in."""
    data, starts, ends, first = word_spans(batch.column("text"), lower=True, gaps=GAPS)
    langs = batch.column("lang").dictionary_encode()
    names = langs.dictionary.cast(pa.binary())
    of_lang = word_hashes(*word_spans(pa.array([b"=" + x.as_py().hex().encode() for x in names], pa.binary()))[:3])
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    hashes = mix(word_hashes(data, starts, ends) + of_lang[langs.indices.to_numpy()][text])
    piece = np.cumsum(BREAKS[data])[starts] if len(starts) else starts
    return data, starts, ends, hashes, text, piece


def _words(batches):
    """The different words of each slice, with how often they occur."""
    for batch in (s for b in batches for s in slices(b)):
        data, starts, ends, hashes, text, _ = _read(batch)
        hashes, at, n = np.unique(hashes, return_index=True, return_counts=True)
        sizes = (ends - starts)[at]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(edges[-1]) - np.repeat(edges[:-1] - starts[at], sizes)
        words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data[place])])
        yield pa.record_batch([batch.column("lang").take(pa.array(text[at])), words.cast(pa.binary()),
                               pa.array(hashes.view(np.int64)), pa.array(n)], ["lang", "word", "w1", "n"])


def _phrases(batches, size: int, bits):
    """The different phrases of ``size`` words in each slice that may be worth counting.

    Both words of a pair must pass the filter; of longer phrases, what is left
    without the last or without the first word.
    """
    bits = bits.value
    for batch in (s for b in batches for s in slices(b)):
        *_, hashes, text, piece = _read(batch)
        n = len(hashes) - size + 1
        if n < 1:
            continue
        words = [hashes[i:i + n] for i in range(size)]
        kept = (text[:n] == text[size - 1:]) & (piece[:n] == piece[size - 1:])
        if size == 2:
            known = _passes(bits, hashes)
            kept &= known[:-1] & known[1:]
        else:
            part = _passes(bits, key([hashes[i:i + n + 1] for i in range(size - 1)]))
            kept &= part[:-1] | part[1:]
        words = [x[kept] for x in words]
        _, at, counts = np.unique(key(words), return_index=True, return_counts=True)
        yield pa.record_batch([*(pa.array(x[at].view(np.int64)) for x in words), pa.array(counts)],
                              [*(f"w{i + 1}" for i in range(size)), "n"])


def _bits(group: tuple, phrases: pa.Table, size: int) -> pa.Table:
    """One part of the filter."""
    keys = key([phrases.column(f"w{i + 1}").to_numpy().view(np.uint64) for i in range(size)])
    part = np.zeros(PART, np.uint8)
    part[keys & np.uint64(PART - 1)] = 1
    return pa.table({"part": pa.array([group[0].as_py()], pa.int64()), "bits": [np.packbits(part, bitorder="little").tobytes()]})


def _with_part(batches, size: int):
    for batch in batches:
        keys = key([batch.column(f"w{i + 1}").to_numpy(zero_copy_only=False).view(np.uint64) for i in range(size)])
        parts = (keys & np.uint64(FILTER - 1)) // np.uint64(PART)
        yield pa.record_batch([*batch.columns, pa.array(parts.astype(np.int64))], [*batch.schema.names, "part"])


def _filter(phrases: DataFrame, size: int):
    """A broadcast filter of ``FILTER`` bits that these phrases pass."""
    names = [f"w{i + 1}" for i in range(size)]
    schema = ", ".join(f"{c} long" for c in names)
    parts = phrases.select(*names).mapInArrow(partial(_with_part, size=size), f"{schema}, part long").groupBy("part")
    bits = np.zeros(FILTER // 8, np.uint8)
    for row in parts.applyInArrow(lambda group, x: _bits(group, x, size), "part long, bits binary").toLocalIterator():
        at = row["part"] * PART // 8
        bits[at:at + PART // 8] = np.frombuffer(row["bits"], np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits)


def _count(docs: DataFrame, size: int, grown: DataFrame) -> DataFrame:
    """``(w1, ..., n)`` of the phrases of ``size`` words that are frequent enough, grown from the given ones."""
    names = [f"w{i + 1}" for i in range(size)]
    found = docs.mapInArrow(partial(_phrases, size=size, bits=_filter(grown, max(1, size - 1))),
                            ", ".join(f"{c} long" for c in [*names, "n"]))
    counted = found.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    return stored(counted, f"phrases-{size}")


def ratio(a: str, *parts: str) -> Column:
    """2,000,000 * a / the sum of the parts, rounded down; exact for counts of any size."""
    total = " + ".join(f"cast({x} as decimal(19, 0))" for x in parts)
    return F.expr(f"(cast({a} as decimal(19, 0)) * 2000000) div ({total})")


def _with_count(phrases: DataFrame, counts: DataFrame, first: int, size: int, name: str) -> DataFrame:
    """Add how often the ``size`` words from the ``first`` on occur."""
    keys = [f"w{i}" for i in range(first, first + size)]
    return phrases.join(counts.select(*[F.col(f"w{i + 1}").alias(k) for i, k in enumerate(keys)], F.col("n").alias(name)), keys)


def _survivors(phrases: DataFrame, longer: DataFrame, size: int) -> DataFrame:
    """Phrases that no phrase of one more word holds nearly always.

    What a still longer phrase holds nearly always, one of these does too.
    """
    names = [f"w{i + 1}" for i in range(size)]
    ends = longer.select(*names, "n").unionByName(
        longer.select(*[F.col(f"w{i + 2}").alias(c) for i, c in enumerate(names)], "n"))
    most = ends.groupBy(*names).agg(F.max("n").alias("most"))
    held = F.expr(f"cast(most as decimal(19, 0)) * 100 >= cast(n as decimal(19, 0)) * {HELD}")
    return phrases.join(most, names, "left").where(~F.coalesce(held, F.lit(False))).drop("most")


def collocations(docs: DataFrame, wanted: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``wanted`` best phrases of each language.

    A-Z are lower-cased.  Words are separated by spaces and tabs, and no phrase
    crosses a line end or one of ``. , ; : ! ?``.  A phrase occurs ``LEAST`` times or
    more.  Of the cuts with the same score the first counts.  Ties in score go to the
    more frequent phrase, then to the one that sorts first.  ``n`` counts all words of
    the language; texts without a language are ``und``, null and empty texts have no
    words.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = docs.mapInArrow(_words, "lang string, word binary, w1 long, n long")
    words = stored(words.groupBy("lang", "word", "w1").agg(F.sum("n").alias("n")), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common = stored(words.where(F.col("n") >= LEAST), "common-words")
    pairs = _with_count(_with_count(_count(docs, 2, common), common, 1, 1, "f1"), common, 2, 1, "f2")
    pairs = stored(pairs.join(common.select("w1", "lang"), "w1").withColumn("score", ratio("n", "f1", "f2")), "pairs")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    open_langs, done, start = sizes.select("lang"), None, START * wanted
    while True:
        ranked = pairs.join(open_langs, "lang").withColumn("place", place).where(F.col("place") <= start)
        cuts = ranked.groupBy("lang").agg(F.min("score").alias("cut"), F.count(F.lit(1)).alias("held"))
        cuts = stored(cuts.select("lang", F.when(F.col("held") == start, F.col("cut")).otherwise(F.lit(0)).alias("cut")), "cuts")
        best = stored(_above(docs, common, pairs.join(cuts, "lang")), "best-phrases")
        found = cuts.join(best.groupBy("lang").count(), "lang", "left")
        settled = stored(found.select("lang", ((F.col("cut") == 0) | (F.coalesce("count", F.lit(0)) >= wanted)).alias("settled")), "settled")
        now = best.join(settled.where("settled"), "lang").drop("settled")
        done = now if done is None else done.unionByName(now)
        open_langs, start = settled.where("not settled").select("lang"), start * 8
        if open_langs.isEmpty():
            return _texts(done, common, wanted).join(sizes, "lang").select(
                "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _above(docs: DataFrame, words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Surviving phrases that score at least their language's cut."""
    docs = docs.join(pairs.select("lang"), "lang", "left_semi")
    bounded = pairs.where(F.greatest(ratio("n", "f1", "n"), ratio("n", "f2", "n")) >= F.col("cut"))
    triples = _count(docs, 3, bounded)
    of_lang = pairs.select("w1", "w2", "lang", "cut", "f1", F.col("n").alias("f12"))
    triples = triples.join(of_lang, ["w1", "w2"])
    quads = _count(docs, 4, triples.where(F.least(ratio("n", "f1", "n"), ratio("n", "f12", "n")) >= F.col("cut")))

    cut3 = _with_count(_with_count(triples, pairs, 2, 2, "f23"), words, 3, 1, "f3")
    cut4 = _with_count(quads.join(of_lang, ["w1", "w2"]), pairs, 3, 2, "f34")
    cut4 = _with_count(_with_count(_with_count(cut4, triples, 1, 3, "f123"), triples, 2, 3, "f234"), words, 4, 1, "f4")
    scored = [_survivors(_scored(pairs, 2, [("f1", "f2")]), triples, 2),
              _survivors(_scored(cut3, 3, [("f1", "f23"), ("f12", "f3")]), quads, 3),
              _scored(cut4, 4, [("f1", "f234"), ("f12", "f34"), ("f123", "f4")])]
    out = None
    for part in scored:
        part = part.where(F.col("score") >= F.col("cut")).select(
            "lang", F.array(*[c for c in ("w1", "w2", "w3", "w4") if c in part.columns]).alias("words"), F.col("n").alias("a"), "l", "r", "score")
        out = part if out is None else out.unionByName(part)
    return out


def _scored(phrases: DataFrame, size: int, cuts: list[tuple[str, str]]) -> DataFrame:
    """Add the score of the worst cut, the first of equal ones, and its parts."""
    worst = F.array_min(F.array(*[F.struct(ratio("n", a, b).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"), F.col(b).alias("r"))
                                 for k, (a, b) in enumerate(cuts)]))
    names = [f"w{i + 1}" for i in range(size)]
    return phrases.withColumn("worst", worst).select("lang", "cut", *names, "n", "worst.score", "worst.l", "worst.r")


def _texts(best: DataFrame, words: DataFrame, wanted: int) -> DataFrame:
    """Spell the phrases and keep the first of each language."""
    # Whatever ties with the last place is spelled too, as ties go by text.
    high = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    best = best.withColumn("high", high).where(F.col("high") <= wanted).drop("high")
    spelled = best.select("*", F.posexplode("words").alias("at", "w1")).join(words.select("w1", F.col("word").cast("string").alias("word")), "w1")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    named = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(phrase.alias("phrase"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return named.withColumn("rank", order.cast("long")).where(F.col("rank") <= wanted)
