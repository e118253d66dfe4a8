"""Find passages of evaluation benchmarks in documents, also when they are reworded.

Latent semantic retrieval in four steps:

1. Word frequencies over all documents give every word its weight (TF-IDF, where
   words more frequent than one in ``STOP_SHARE`` weigh next to nothing).
2. Documents are read as overlapping passages, and long items are cut into pieces
   of that length.  By the Cauchy-Schwarz inequality a passage's cosine with any
   piece is at most the share of its length that lies in words of the benchmark;
   passages under ``MIN_COSINE`` by that bound end here.
3. A randomised singular value decomposition of the passages left and of the pieces
   gives latent directions.  Tasks multiply their passages with the directions of
   the last round, and only the summed products, of the size of the benchmark's
   vocabulary, meet.  Passages whose latent vector is close to a piece's are
   candidates.  Pieces are searched in blocks of at most ``DIRECTIONS``, each with
   directions of its own, so that every piece has room in its latent space.
4. Candidates go back to their documents.  One counts when the longest common
   subsequence of the whole item with the words where it should stand has enough
   of the item's weight, and the item's answer is there.

The documents are read three times (four with items of a few words), however many
items there are; blocks read only the passages left by step 2.  The benchmark, its
vocabulary and the directions are small whatever the corpus is.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import WORD, stored
from ledgerline.llm.windows import slices, word_hashes, word_spans

BUCKETS = 1 << 17
STOP_SHARE = 1_000
DIRECTIONS, ROUNDS = 256, 2
MIN_COSINE, MIN_ANSWER = 0.45, 0.5
PART = 1 << 14


class Scale(NamedTuple):
    """How items of some length are searched."""

    passage: int  #: words of a passage
    stride: int  #: words from one passage to the next
    around: int  #: words before and after an item's place that are compared with it
    common: float  #: the share of the item's weight that must be there


#: Items of fewer words are short: in long passages they would drown.
SHORT = 12
SCALES = {True: Scale(12, 6, 24, 0.8), False: Scale(32, 16, 64, 0.6)}

SUMS = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("values", T.BinaryType())])


def _parts(values: np.ndarray):
    """A large array of numbers as rows of equal parts."""
    flat = values.astype("<f8").ravel()
    for i in range(0, len(flat), PART):
        yield pa.record_batch([pa.array([i // PART], pa.int32()), pa.array([flat[i:i + PART].tobytes()])], ["part", "values"])


def _total(sums: DataFrame, n: int) -> np.ndarray:
    """The sum of such arrays of all tasks, added up part by part; ``n`` numbers reach the driver."""

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(*(c.to_pylist() for c in batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(values, "<f8")
        for part, values in totals.items():
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([values.tobytes()])], ["part", "values"])

    out = np.zeros(n)
    for part, values in sums.repartition("part").mapInArrow(add, SUMS).collect():
        out[part * PART:part * PART + len(values) // 8] = np.frombuffer(values, "<f8")
    return out


#: Marks that may end a word without making another word of it.
MARKS = np.frombuffer(b".,;:!?\"')", np.uint8)


def _hash_texts(texts: pa.Array):
    """The words of texts: bytes, starts, ends, first word of each text, and hashes without case and marks."""
    data, starts, ends, first = word_spans(texts, lower=True)
    last = ends.copy()
    for _ in range(3):
        trim = (last - starts > 1) & np.isin(data[last - 1], MARKS) if len(last) else np.zeros(0, bool)
        last[trim] -= 1
    return data, starts, ends, first, word_hashes(data, starts, last)


def _count_words(batches):
    counts = np.zeros(BUCKETS)
    for batch in (s for b in batches for s in slices(b)):
        hashes = _hash_texts(batch.column("text"))[-1]
        counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(int), minlength=BUCKETS)
    yield from _parts(counts)


def _add_rows(groups: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each of ``n`` groups; rows of a group stand together."""
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    if len(groups):
        first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        out[groups[first]] = np.add.reduceat(rows, first)
    return out


class Items:
    """The benchmark's items, and what the words of the corpus weigh."""

    def __init__(self, rows: list[tuple], counts: np.ndarray):
        self.ids = [r[0] for r in rows]
        # The logarithm of a word's rarity; it fades to nothing for words beyond the stop share.
        self.weights = np.log1p((counts.sum() / STOP_SHARE / np.maximum(counts, 1)) ** 2) / 2
        *_, first, hashes = _hash_texts(pa.array([r[1] for r in rows], pa.string()))
        self.words = [hashes[a:b] for a, b in zip(first, first[1:])]
        # The answer is what the item ends with: its given answer, or else its last sentence.
        answers = [r[2] or re.split(r"(?<=[.!?])\s+", r[1].strip())[-1] for r in rows]
        *_, first, hashes = _hash_texts(pa.array(answers, pa.string()))
        self.answers = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]

    def scale(self, item: int) -> Scale:
        return SCALES[len(self.words[item]) < SHORT]

    def pieces(self, scale: Scale) -> list[tuple[int, int, np.ndarray]]:
        """The items of a scale, cut to the length of its passages: item, first word and words of each piece.

        The last piece takes what is left, so it may be almost twice as long.
        """
        out = []
        for item, words in enumerate(self.words):
            if self.scale(item) == scale:
                starts = [scale.passage * k for k in range(max(len(words) // scale.passage, 1))]
                out += [(item, a, words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])]
        return out

    def weight(self, hashes: np.ndarray) -> np.ndarray:
        return self.weights[(hashes % np.uint64(BUCKETS)).astype(int)]

    def matches(self, item: int, words: np.ndarray) -> float:
        """The item's weight in its longest common subsequence with the words, or 0 if its answer is missing."""
        answer = self.answers[item]
        if len(answer) and np.isin(answer, words).mean() < MIN_ANSWER:
            return 0.0
        weights = self.weight(self.words[item]) + 0.1
        best = np.zeros(len(words) + 1)
        for word, weight in zip(self.words[item], weights):
            new = np.maximum(best[1:], np.where(words == word, best[:-1] + weight, 0))
            best[1:] = np.maximum.accumulate(new)
        return float(best[-1] / weights.sum())


class Block:
    """Some pieces of items with their vocabulary and, once fitted, the latent directions."""

    def __init__(self, items: Items, pieces: list[tuple[int, int, np.ndarray]]):
        self.weight = items.weight
        self.places = np.array([x[:2] for x in pieces])
        self.words = [x[2] for x in pieces]
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.directions = np.zeros((len(self.vocabulary), 0), np.float32)
        self.latents = np.zeros((0, 0), np.float32)

    def term(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word in the benchmark's vocabulary; -1 for others."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def matrix(self, passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The passages' unit TF-IDF vectors: row, term and value of what lies in the vocabulary, by row."""
        words, row = np.concatenate(passages), np.repeat(np.arange(len(passages)), [len(x) for x in passages])
        term, square = self.term(words), self.weight(words) ** 2
        length = np.sqrt(np.maximum(np.bincount(row, square, len(passages)), 1e-18))
        inside = term >= 0
        cells, place = np.unique(row[inside] * len(self.vocabulary) + term[inside], return_inverse=True)
        row, term = np.divmod(cells, len(self.vocabulary))
        values = np.sqrt(np.bincount(place, square[inside], len(cells))) / length[row]
        return row, term, values.astype(np.float32)

    def latent(self, passages: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
        """The passages times the directions."""
        row, term, values = self.matrix(passages)
        return _add_rows(row, values[:, None] * directions[term], len(passages))

    def multiply(self, passages: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
        """The passages, transposed, times themselves, times the directions."""
        out = np.zeros(directions.shape)
        for i in range(0, len(passages), 500):
            row, term, values = self.matrix(passages[i:i + 500])
            latent = _add_rows(row, values[:, None] * directions[term], 500)
            order = np.argsort(term, kind="stable")
            out += _add_rows(term[order], values[order, None] * latent[row[order]], len(out))
        return out


def _near_vocabulary(shared, scale: Scale):
    """Passages that may be close to a piece of an item."""

    def run(batches):
        b = shared.value
        for batch in (s for x in batches for s in slices(x)):
            *_, first, hashes = _hash_texts(batch.column("text"))
            square = b.weight(hashes) ** 2
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (square, np.where(b.term(hashes) >= 0, square, 0))]
            sizes = np.diff(first)
            n = np.where(sizes > 0, np.maximum(-(-(sizes - scale.passage) // scale.stride), 0) + 1, 0)
            text = np.repeat(np.arange(len(n)), n)
            start = first[text] + scale.stride * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
            end = np.minimum(start + scale.passage, first[text + 1])
            whole, inside = (s[end] - s[start] for s in sums)
            some = np.flatnonzero(inside >= np.maximum(MIN_COSINE**2 * whole, 1e-9))
            text, start, end = text[some], start[some], end[some]
            yield pa.record_batch(
                [*(batch.column(c).take(pa.array(text)) for c in ("doc_id", "text_hash")), pa.array(start - first[text]),
                 pa.array([hashes[x:y].tobytes() for x, y in zip(start, end)], pa.binary())],
                ["doc_id", "text_hash", "at", "words"])

    return run


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _read(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _multiply(shared, directions):
    """One round of the range finder: the passages times the directions, times the passages."""

    def run(batches):
        b, out = shared.value, np.zeros(directions.value.shape)
        for batch in batches:
            out += b.multiply(_read(batch.column("words")), directions.value)
        yield from _parts(out)

    return run


def _near_pieces(shared):
    """Candidates by latent cosine: where in the document the whole item would start."""

    def run(batches):
        b = shared.value
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                # Passages keep their length: what lies outside the vocabulary counts against them.
                cosine = b.latent(_read(part.column("words")), b.directions) @ b.latents.T
                row, piece = np.nonzero(cosine >= MIN_COSINE)
                item, offset = b.places[piece].T
                at = part.column("at").to_numpy()[row]
                yield pa.record_batch(
                    [*(part.column(c).take(pa.array(row)) for c in ("doc_id", "text_hash")), pa.array(item), pa.array(at - offset),
                     pa.array(at), pa.array(cosine[row, piece].astype(float))],
                    ["doc_id", "text_hash", "item", "start", "at", "cosine"])

    return run


def _confirm(shared):
    """Candidates that have enough in common with their item."""

    def run(batches):
        items = shared.value
        for batch in (s for x in batches for s in slices(x)):
            *_, first, hashes = _hash_texts(batch.column("text"))
            found = []
            for row, near in enumerate(batch.column("near").to_pylist()):
                words = hashes[first[row]:first[row + 1]]
                for x in near:
                    item, start, scale = x["item"], x["start"], items.scale(x["item"])
                    end = start + max(len(items.words[item]), scale.passage) + scale.around
                    common = items.matches(item, words[max(start - scale.around, 0):max(end, 0)])
                    if common >= scale.common:
                        found.append((row, items.ids[item], x["at"], x["cosine"], common))
            row, *values = zip(*found) if found else [()] * 5
            row = pa.array(row, pa.int64())
            types = pa.int64(), pa.int64(), pa.float64(), pa.float64()
            yield pa.record_batch(
                [*(batch.column(c).take(row) for c in ("doc_id", "text_hash")), *map(pa.array, values, types)],
                ["doc_id", "text_hash", "item_id", "at", "cosine", "common"])

    return run


def _fit(passages: DataFrame, block: Block) -> None:
    """Find the latent directions of a block from the passages and its own pieces."""
    context = passages.sparkSession.sparkContext
    shared = context.broadcast(block)
    k = min(DIRECTIONS, len(block.words), len(block.vocabulary))
    draw = np.random.default_rng(1).standard_normal((len(block.vocabulary), k)).astype(np.float32)
    directions = np.linalg.qr(block.multiply(block.words, draw) + 1e-6 * draw)[0].astype(np.float32)
    for _ in range(ROUNDS):
        sums = passages.mapInArrow(_multiply(shared, context.broadcast(directions)), SUMS)
        of_corpus = _total(sums, directions.size).reshape(directions.shape)
        of_items = block.multiply(block.words, directions)
        # The items weigh as much as the corpus, so that each has its directions.
        both = of_items / max(np.linalg.norm(of_items), 1e-9) + of_corpus / max(np.linalg.norm(of_corpus), 1e-9)
        directions = np.linalg.qr(both)[0].astype(np.float32)
    block.directions, block.latents = directions, _unit(block.latent(block.words, directions))


def _candidates(docs: DataFrame, items: Items, scale: Scale) -> list[DataFrame]:
    """Places in documents that are close to a piece of an item of this scale, one table for each block of pieces."""
    pieces = items.pieces(scale)
    if not pieces:
        return []
    context = docs.sparkSession.sparkContext
    field, long = T.StructField, T.LongType()
    keys = docs.select("doc_id", "text_hash").schema.fields
    schema = T.StructType([*keys, field("at", long), field("words", T.BinaryType())])
    out = T.StructType([*keys, *(field(c, long) for c in ("item", "start", "at")), field("cosine", T.DoubleType())])
    everything = context.broadcast(Block(items, pieces))
    passages = stored(docs.mapInArrow(_near_vocabulary(everything, scale), schema), "passages")
    found = []
    for i in range(0, len(pieces), DIRECTIONS):
        block = Block(items, pieces[i:i + DIRECTIONS])
        _fit(passages, block)
        found.append(passages.mapInArrow(_near_pieces(context.broadcast(block)), out))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, item_id, at, cosine, common)``: the best match of each item in each document.

    ``benchmark`` has ``item_id`` (a whole number), ``text`` and perhaps ``answer``;
    it is held by every machine, so it should stay under some 100,000 items.  Items
    may have any length.  ``at`` is the first word of the passage that led to the
    match and ``common`` the share of the item found.  Null and empty texts match
    nothing.
    """
    spark = docs.sparkSession
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer)
    rows = [tuple(r) for r in rows.distinct().orderBy(*rows.columns).collect() if r[0] is not None and WORD.search(r[1] or "")]
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    field, double = T.StructField, T.DoubleType()
    out = T.StructType([*docs.schema.fields[:2], field("item_id", T.LongType()), field("at", T.LongType()),
                        field("cosine", double), field("common", double)])
    if not rows:
        return spark.createDataFrame([], out).select("doc_id", "text_hash", "item_id", "at", "cosine", "common")

    items = Items(rows, _total(docs.mapInArrow(_count_words, SUMS), BUCKETS))
    places = reduce(DataFrame.unionAll, [x for scale in SCALES.values() for x in _candidates(docs, items, scale)])
    # Pieces of one copy agree on where it starts, so it is compared once.
    places = places.groupBy("doc_id", "text_hash", "item", "start").agg(F.max(F.struct("cosine", "at")).alias("x"))
    near = places.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_list(F.struct("item", "start", "x.cosine", "x.at")).alias("near"))
    # Stored first: its size then decides how it is joined.
    near = stored(near, "candidates")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    found = docs.join(near, same).select("doc_id", "text_hash", "text", "near").mapInArrow(_confirm(spark.sparkContext.broadcast(items)), out)
    best = found.groupBy("doc_id", "text_hash", "item_id").agg(F.max(F.struct("common", "cosine", "at")).alias("x"))
    return best.select("doc_id", "text_hash", "item_id", "x.at", "x.cosine", "x.common")
