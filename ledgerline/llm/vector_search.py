"""Nearest vectors by inner product, found with randomly rotated one-bit codes.

Every vector is turned by one random rotation into ``BITS`` coordinates, of which
only the signs are kept, with two scalars: one corrects the inner product of the
signs with a rotated query to an estimate of the true inner product, the other
bounds the estimate's error.  Vectors are compared with all queries through these
codes alone, in blocks of fixed size:

1. the best lower bounds of each block give a score that a query's nearest vectors
   reach for certain;
2. vectors whose upper bound reaches it are reranked with the original vectors,
   which travel with the codes.

The bounds hold for a vector with a chance of over 0.99, so nearly all true
neighbours are found however many vectors there are.  Equal vectors are searched
once, however many rows share them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Length of a code.  The error shrinks with its square root.
BITS = 512
#: Width of the error bounds, in standard deviations of the estimate.
ERROR = 2.6
#: So many vectors meet so many queries in one group.
VECTORS, QUERIES = 8192, 2048
#: Queries compared at once within a group.
AT_ONCE = 256


def rotation(dim: int) -> np.ndarray:
    """The first ``dim`` columns of a random rotation of ``max(BITS, dim)`` coordinates."""
    drawn = np.random.default_rng(1).standard_normal((max(BITS, -(-dim // 8) * 8), dim))
    return np.linalg.qr(drawn)[0].astype(np.float32)


def _matrix(vectors: pa.Array | pa.ChunkedArray, dim: int, kind: type = np.float32) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, dim)


def _encode(batches, dim: int):
    """The signs of each rotated vector, the scale of its estimates and their error for a query of length 1."""
    turn = rotation(dim).T
    for batch in batches:
        vectors = _matrix(batch.column("vector"), dim, np.float64)
        length = np.sqrt((vectors ** 2).sum(1))
        turned = (vectors / length[:, None]).astype(np.float32) @ turn
        n = turned.shape[1]
        kept = np.abs(turned).sum(1) / np.sqrt(n)  # how much of the vector's direction its signs keep
        error = np.sqrt(np.maximum(0, 1 - kept ** 2)) / kept / np.sqrt(n - 1)
        codes = np.packbits(turned > 0, axis=1)
        yield pa.record_batch([batch.column("id"), batch.column("vector"), pa.array([x.tobytes() for x in codes], pa.binary()),
                               pa.array((length / kept / np.sqrt(n)).astype(np.float32)),
                               pa.array((length * error * ERROR).astype(np.float32))], ["id", "vector", "code", "scale", "slack"])


def _estimates(codes: pa.Table, queries: pa.Table, dim: int):
    """Estimated inner products of some queries at a time with all codes, and their error bounds."""
    packed = np.frombuffer(b"".join(codes.column("code").to_pylist()), np.uint8).reshape(codes.num_rows, -1)
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    scale, slack = codes.column("scale").to_numpy(), codes.column("slack").to_numpy()
    asked = _matrix(queries.column("vector"), dim)
    turned, length = asked @ rotation(dim).T, np.sqrt((asked ** 2).sum(1))
    for at in range(0, len(asked), AT_ONCE):
        some = slice(at, at + AT_ONCE)
        yield some, (turned[some] @ signs.T) * scale, length[some, None] * slack


def _best_bounds(key: tuple, codes: pa.Table, queries: pa.Table, dim: int, k: int) -> pa.Table:
    """Each query's ``k`` greatest lower bounds among the codes."""
    if not codes.num_rows or not queries.num_rows:
        return pa.table({"query": pa.array([], pa.int64()), "bounds": pa.array([], pa.list_(pa.float32()))})
    out = []
    for _, estimate, slack in _estimates(codes, queries, dim):
        low = estimate - slack
        out += list(np.partition(low, -k, axis=1)[:, -k:] if low.shape[1] > k else low)
    return pa.table({"query": queries.column("id"), "bounds": pa.array(out, pa.list_(pa.float32()))})


def _rerank(key: tuple, codes: pa.Table, queries: pa.Table, dim: int) -> pa.Table:
    """The vectors that reach what a query's nearest have for certain, with their exact inner products.

    Only vectors whose upper bound reaches it are looked at.
    """
    query, found, score = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
    if codes.num_rows and queries.num_rows:
        least = queries.column("least").to_numpy()
        vectors, asked = (_matrix(x.column("vector"), dim, np.float64) for x in (codes, queries))
        for some, estimate, slack in _estimates(codes, queries, dim):
            for i, reaches in enumerate(estimate + slack >= least[some, None], some.start):
                near = np.flatnonzero(reaches)
                exact = (vectors[near] * asked[i]).sum(1)
                kept = exact >= least[i]
                query.append(np.full(kept.sum(), i))
                found.append(near[kept])
                score.append(exact[kept])
    query, found = (pa.array(np.concatenate(x)) for x in (query, found))
    return pa.table({"query": queries.column("id").take(query), "id": codes.column("id").take(found),
                     "score": np.concatenate(score)})


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero; false for null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows nearest to each query row, itself left out.

    ``vectors`` has an integer ``vec_id`` and ``embedding``, an array of numbers.
    Nearness is the inner product, in double precision; ties go to the smaller
    vec_id.  Vectors that are null, zero or hold null or non-finite components take
    no part, nor do those of another length than most.  Rows without a vec_id are
    left out; a repeated row counts once.  Fewer than ``k`` are returned if there
    are no more.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim = common["dim"]
    rows = stored(rows.where(F.size("vector") == dim), "vectors")

    # One class for each different vector, named by its least row; only its first rows can be among the nearest.
    classes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.max("asks").alias("asks")), "vector-classes")
    members = rows.join(classes.select("vector", "id"), "vector").select("id", "vec_id", "asks").distinct()
    members = stored(members, "vector-members")
    order = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    first = members.select("id", "vec_id").withColumn("n", order).where(F.col("n") <= k + 1).drop("n")

    kind = rows.schema["vector"].dataType.simpleString()
    codes = stored(classes.select("id", "vector").mapInArrow(
        partial(_encode, dim=dim), f"id long, vector {kind}, code binary, scale float, slack float"), "vector-codes")
    n_groups, n_blocks = -(-classes.count() // VECTORS), max(1, -(-classes.where("asks").count() // QUERIES))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    key = ["group", "block"]
    met = codes.select("*", part(n_groups).alias("group"), every(n_blocks).alias("block"))
    asked = classes.where("asks").select("id", "vector", part(n_blocks).alias("block"))
    bounds = met.drop("vector").groupBy(*key).cogroup(asked.select("*", every(n_groups).alias("group")).groupBy(*key)).applyInArrow(
        lambda key, a, b: _best_bounds(key, a, b, dim, k + 1), "query long, bounds array<float>")
    best = F.sort_array(F.flatten(F.collect_list("bounds")), asc=False)
    least = bounds.groupBy("query").agg(F.coalesce(F.get(best, F.lit(k)), F.lit(float("-inf"))).cast("float").alias("least"))
    asked = stored(asked.join(least.withColumnRenamed("query", "id"), "id"), "vector-queries")
    scored = met.groupBy(*key).cogroup(asked.select("*", every(n_groups).alias("group")).groupBy(*key)).applyInArrow(
        lambda key, a, b: _rerank(key, a, b, dim), "query long, id long, score double")

    def top(by: str, ties: str) -> Column:
        return F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), ties))

    near = stored(scored, "near-vectors").withColumn("n", top("query", "id")).where(F.col("n") <= k + 1).drop("n")
    near = near.join(first, "id").withColumn("n", top("query", "vec_id")).where(F.col("n") <= k + 1).drop("n", "id")
    asking = members.where("asks").select(F.col("id").alias("query"), F.col("vec_id").alias("query_id"))
    out = near.join(asking, "query").where("vec_id != query_id").withColumn("rank", top("query_id", "vec_id"))
    return out.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
