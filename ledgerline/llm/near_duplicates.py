"""Groups of documents whose short runs of words are at least four fifths the same.

1. Every text becomes a set of hashed runs of words.  Texts with equal sets form a
   class, which one of them stands for from here on.
2. MinHash signatures are cut into bands; classes with an equal band are
   candidates.  In each such bucket the class that has most company in its other
   buckets is the pivot, and all members are gathered under it.  However large a
   group of near copies, this gives a few rows for each member, not pairs.
3. Each member is compared with its pivot.  Members linked to the pivot need no
   comparison with each other.  Only those that aren't linked are compared with
   all others under the pivot, in blocks of bounded size that Spark deals out.
4. A comparison looks at the signatures batch by batch and stops as soon as the
   posterior probability of enough similarity falls under ``MISS``; survivors are
   compared exactly, on the whole sets.
5. Links are contracted round by round into components.

With 32 bands of four values a pair at the threshold shares no band with a
probability of 5e-8, and more similar pairs with less.
"""

from __future__ import annotations

from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import stored
from ledgerline.llm.windows import mix, run_hashes, slices, word_hashes, word_spans

SIMILARITY = 80  # per cent
BANDS, ROWS, BATCH = 32, 4, 32
MISS = 1e-6
#: Members compared with as many others in one go.
BLOCK = 64

MULTIPLIERS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _least_matches() -> list[tuple[int, int]]:
    """For each number of compared values, the matches under which a pair is dropped.

    With a uniform prior the posterior of the similarity after m matches of n is
    Beta(m + 1, n - m + 1); it exceeds t with the probability that of n + 1 draws
    with chance t at most m succeed.
    """
    t, out = SIMILARITY / 100, []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


LEAST_MATCHES = _least_matches()


def _shingles(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted set of hashed runs of ``n`` words of each text; a shorter text is one run."""
    data, starts, ends, first = word_spans(texts, lower=True)
    words = word_hashes(data, starts, ends)
    runs = run_hashes(words, n)
    return [np.unique(runs[a:b - n + 1]) if b - a >= n else run_hashes(words[a:b], int(b - a)) if b > a else words[:0]
            for a, b in zip(first, first[1:])]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each set, none of them empty, under each multiplier."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(MULTIPLIERS)), np.uint32)
    for k, factor in enumerate(MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(values * factor, first)
    return out


def _sketch(batches, n: int):
    """Size, digest and band hashes of each text's set."""
    for batch in (s for b in batches for s in slices(b)):
        sets = _shingles(batch.column("text"), n)
        full = [i for i, x in enumerate(sets) if len(x)]
        one, two = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
        bands: list = [None] * len(sets)
        if full:
            values = _signatures([sets[i] for i in full]).astype(np.uint64).reshape(-1, ROWS)
            keys = values[:, 0]
            for k in range(1, ROWS):
                keys = mix(keys) + values[:, k]
            keys = mix(keys.reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            for i, row in zip(full, keys.view(np.int64)):
                bands[i] = row
                one[i], two[i] = mix(sets[i]).sum(), mix(~sets[i]).sum()
        empty = np.array([not len(x) for x in sets])
        yield pa.record_batch([batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                               pa.array(one.view(np.int64), mask=empty), pa.array(two.view(np.int64), mask=empty),
                               pa.array(bands, pa.list_(pa.int64())), batch.column("text_hash")],
                              ["doc_id", "n_shingles", "one", "two", "bands", "text_hash"])


def _with_sets(batches, n: int):
    """Signature and set, as bytes, of the texts of candidates."""
    for batch in (s for b in batches for s in slices(b)):
        sets = _shingles(batch.column("text"), n)
        ones = batch.column("one").to_pylist()
        # Rows that share a doc_id with the candidate, but not its text, go.
        same = [i for i, x in enumerate(sets) if len(x) and int(mix(x).sum().view(np.int64)) == ones[i]]
        if same:
            sets = [sets[i] for i in same]
            yield pa.record_batch([*(batch.column(c).take(pa.array(same)) for c in ("pivot", "member", "n_members")),
                                   pa.array([x.tobytes() for x in _signatures(sets)], pa.binary()),
                                   pa.array([x.tobytes() for x in sets], pa.binary())],
                                  ["pivot", "member", "n_members", "signature", "shingles"])


def similar(one: tuple[np.ndarray, np.ndarray], signatures: np.ndarray, sets: list[np.ndarray]) -> list[int]:
    """Which of the sets are similar enough to the first, given as signature and set."""
    left, matches, at = np.arange(len(sets)), np.zeros(len(sets), int), 0
    for n, least in LEAST_MATCHES:
        matches = matches + (signatures[left, at:n] == one[0][at:n]).sum(1)
        left, matches, at = left[matches >= least], matches[matches >= least], n
    out = []
    for i in left.tolist():
        a, b = len(one[1]), len(sets[i])
        if 100 * min(a, b) >= SIMILARITY * max(a, b):
            both = len(np.intersect1d(one[1], sets[i], assume_unique=True))
            if 100 * both >= SIMILARITY * (a + b - both):
                out.append(i)
    return out


def _read(batch: pa.RecordBatch, suffix: str = "") -> tuple[np.ndarray, list[np.ndarray]]:
    signatures = np.frombuffer(b"".join(batch.column("signature" + suffix).to_pylist()), np.uint32)
    return (signatures.reshape(batch.num_rows, -1),
            [np.frombuffer(x, np.uint64) for x in batch.column("shingles" + suffix).to_pylist()])


def _meet_pivot(batches):
    """Whether each member is linked to its pivot."""
    for batch in batches:
        if batch.num_rows:
            (a, x), (b, y) = _read(batch), _read(batch, "_p")
            linked = [bool(similar((a[i], x[i]), b[i:i + 1], y[i:i + 1])) for i in range(len(x))]
            yield pa.record_batch([batch.column("pivot"), batch.column("member"), pa.array(linked, pa.bool_())],
                                  ["pivot", "member", "linked"])


def _meet_block(table: pa.Table) -> pa.Table:
    """Links of the open members of one block with its other members, enough to connect all that are similar."""
    asks = np.array(table.column("asks").to_pylist(), bool)
    batch = table.combine_chunks().to_batches()[0]
    signatures, sets = _read(batch)
    members, linked = batch.column("member"), np.array(batch.column("linked").to_pylist(), bool)
    others = np.flatnonzero(~asks)
    pairs = []
    for i in np.flatnonzero(asks):
        found = others[similar((signatures[i], sets[i]), signatures[others], [sets[j] for j in others])]
        to_pivot = found[linked[found]]  # all of these are connected already: one link is enough
        pairs += [(i, j) for j in [*found[~linked[found]], *to_pivot[:1]] if members[int(i)] != members[int(j)]]
    a, b = np.array(pairs, int).reshape(-1, 2).T
    return pa.table({"a": members.take(pa.array(a)), "b": members.take(pa.array(b))})


def _candidates(classes: DataFrame) -> DataFrame:
    """``(pivot, member, one, n_members)`` for every class that shares a band with another."""
    rows = classes.select("doc_id", "one", F.explode("bands").alias("band"))
    company = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = stored(rows.join(stored(company, "bands"), "band"), "bucket-members")
    known = rows.groupBy("doc_id").agg(F.sum("n").alias("company"))
    rows = stored(rows.join(known, "doc_id").select("band", "doc_id", "one", "company"), "bucket-company")
    pivots = stored(rows.groupBy("band").agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot")), "pivots")
    pairs = rows.join(pivots, "band").select("pivot", F.col("doc_id").alias("member"), "one").distinct()
    pairs = stored(pairs, "pivot-members")
    return pairs.join(stored(pairs.groupBy("pivot").agg(F.count(F.lit(1)).alias("n_members")), "pivot-sizes"), "pivot")


def _links(docs: DataFrame, classes: DataFrame, id_type: T.DataType, n: int) -> DataFrame:
    """Pairs ``(a, b)`` of classes, enough to connect all that are similar."""
    field = T.StructField
    pairs = _candidates(classes).withColumn("doc_id", F.col("member"))
    schema = T.StructType([field("pivot", id_type), field("member", id_type), field("n_members", T.LongType()),
                           field("signature", T.BinaryType()), field("shingles", T.BinaryType())])
    groups = stored(pairs.join(docs, "doc_id").mapInArrow(partial(_with_sets, n=n), schema), "candidates")
    pivots = stored(groups.where("pivot = member").select(
        "pivot", F.col("signature").alias("signature_p"), F.col("shingles").alias("shingles_p")), "pivot-sets")
    met = stored(groups.join(pivots, "pivot").mapInArrow(_meet_pivot, T.StructType(
        [field("pivot", id_type), field("member", id_type), field("linked", T.BooleanType())])), "met-pivots")
    alone = stored(met.where("not linked").groupBy("pivot").agg(F.count(F.lit(1)).alias("n_open")), "open-pivots")

    # Open members ask, in chunks, all blocks of the members under their pivot.
    rows = groups.join(met, ["pivot", "member"]).join(alone, "pivot")

    def chunks(n: str) -> Column:
        return F.ceil(F.col(n) / BLOCK).cast("int")

    place = F.xxhash64("member")
    blocks = rows.select("pivot", "member", "signature", "shingles", "linked", F.lit(False).alias("asks"),
                         F.pmod(place, chunks("n_members")).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), chunks("n_open") - 1)).alias("chunk"))
    asking = rows.where("not linked").select(
        "pivot", "member", "signature", "shingles", "linked", F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0), chunks("n_members") - 1)).alias("block"),
        F.pmod(place, chunks("n_open")).cast("int").alias("chunk"))
    pair = T.StructType([field("a", id_type), field("b", id_type)])
    more = blocks.unionByName(asking).groupBy("pivot", "block", "chunk").applyInArrow(_meet_block, pair)
    first = met.where("linked and pivot != member").select(F.col("pivot").alias("a"), F.col("member").alias("b"))
    return stored(first.unionByName(more).distinct(), "links")


def _drawn(node: str, draw: int) -> Column:
    """A node with its place in an order that each draw shuffles."""
    return F.struct(F.xxhash64(F.lit(draw), F.col(node)).alias("place"), F.col(node).alias("to"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of the links; a component is named by its least node.

    In each round every node joins the neighbour that comes first in an order
    drawn anew, and links inside a component vanish; the number of rounds grows
    with the logarithm of the longest chain.
    """
    edges, names, n = links.where("a != b"), None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy("a").agg(F.min(_drawn("b", n)).alias("x"))
        to = stored(to.select(F.col("a").alias("node"), F.least("x", _drawn("a", n))["to"].alias("to")), "joined")
        if names is None:
            names = to.withColumnRenamed("to", "name")
        else:
            names = stored(names.join(to.withColumnRenamed("node", "name"), "name", "left")
                           .select("node", F.coalesce("to", "name").alias("name")), "names")
        edges = stored(
            edges.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        n += 1
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    least = stored(names.groupBy("name").agg(F.min("node").alias("component")), "least")
    return names.join(least, "name").select("node", "component")


def near_duplicates(docs: DataFrame, shingle: int = 2) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_hash)``, one row for each input row.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text's set has its runs of ``shingle`` words, and a shorter text
    is one run.  The longer the runs, the closer copies must be.  Texts are
    linked when the sets' intersection has at least 80 per cent of their union.
    ``component_id`` is the smallest doc_id that links lead to; that document is
    kept.  Texts without words, null among them, are linked with nothing.  Rows
    that share a doc_id stand for one document: a link of one is a link of all.
    A row without a doc_id is kept only if no text like it has one.
    """
    id_field = docs.schema["doc_id"]
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    long = T.LongType()
    sketches = stored(docs.mapInArrow(partial(_sketch, n=shingle), T.StructType([
        id_field, T.StructField("n_shingles", long), T.StructField("one", long), T.StructField("two", long),
        T.StructField("bands", T.ArrayType(long)), T.StructField("text_hash", long)])), "sketches")
    equal = stored(sketches.where("n_shingles > 0").groupBy("one", "two").agg(F.min("doc_id").alias("first")), "classes")
    classes = sketches.join(equal.where("first is not null"), ["one", "two"]).where("doc_id = first")
    classes = classes.select("doc_id", "one", "two", "bands").dropDuplicates(["one", "two"])
    groups = components(_links(docs, classes, id_field.dataType, shingle))
    found = equal.join(groups.withColumnRenamed("node", "first"), "first", "left")
    found = stored(found.select("one", "two", F.coalesce("component", "first").alias("component_id")), "class-groups")
    out = sketches.drop("bands").join(found, ["one", "two"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash")
