"""Nearest neighbours by inner product, over one-bit codes.

Vectors are turned by a random rotation and each coordinate is reduced to its sign. From
the packed signs and two scalars per vector follows an unbiased estimate of its inner
product with a query, and a bound of the estimate's error. Only vectors whose estimate,
raised by the bound, reaches the best found so far are compared exactly.

Queries and vectors meet in blocks of fixed size, so tasks stay small and every vector
is considered for every query.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.llm.storage import stored

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 14, 1 << 13
#: Vectors scanned at a time within a block.
SCAN = 1 << 10
#: Standard deviations of the estimate that its error bound covers.
ERROR_WIDTH = 3.0


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the scale of the estimate and the error bound per unit of query length.

    The scale divides out how well the signs match their vector; the bound grows with
    what the signs miss of it."""
    turned = vectors @ turn.T
    length = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(axis=1) / (length * math.sqrt(len(turn)))
    miss = np.sqrt(np.maximum(1 - match ** 2, 0)) / match
    scale = length / match / math.sqrt(len(turn))
    return np.packbits(turned > 0, axis=1), scale, length * miss * ERROR_WIDTH / math.sqrt(max(len(turn) - 1, 1))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query position, id, inner product)`` of each query's ``k`` best vectors.

    Equal products are ordered by id, and a query's own id is left out."""
    codes, scale, bound = encode(vectors, turn)
    turned = (queries @ turn.T).astype(np.float32)
    lengths = np.linalg.norm(queries, axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(vectors), SCAN):
        part = slice(start, start + SCAN)
        signs = np.unpackbits(codes[part], axis=1, count=len(turn)).astype(np.float32) * 2 - 1
        estimate = turned @ signs.T * scale[part].astype(np.float32)
        slack = np.outer(lengths, bound[part]).astype(np.float32)
        # As many vectors as are asked for, and the query itself, are sure to reach this.
        sure = np.full(len(queries), -np.inf)
        if estimate.shape[1] > k:
            sure = -np.partition(slack - estimate, k, axis=1)[:, k]
        for q in np.arange(len(queries)):
            near = np.flatnonzero(estimate[q] + slack[q] >= max(best[q, -1], sure[q])) + start
            near = near[ids[near] != query_ids[q]]
            if not len(near):
                continue
            # Row sums don't depend on a row's place, so equal vectors tie exactly.
            score = np.concatenate([best[q], (vectors[near] * queries[q]).sum(axis=1)])
            named = np.concatenate([best_ids[q], ids[near]])
            top = np.lexsort((named, -score))[:k]
            best[q], best_ids[q] = score[top], named[top]
    rows, places = np.nonzero(best > -np.inf)
    return rows, best_ids[rows, places], best[rows, places]


def usable(vector: Column) -> Column:
    """True for vectors of finite components that aren't all 0."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, seed: int = 0) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other vectors of each query.

    ``score`` is the inner product in double precision; equal ones are ranked by id.
    Vectors that are null, all 0, or hold null or non-finite components take no part. Those
    of different lengths have no product, so each length is searched by itself. Ids are
    longs; of repeated ids, each row counts. With fewer than ``k`` others, all are returned."""
    rows = vectors.withColumn("_query", is_query).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col("_query").alias("query"))
    rows = stored(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries"))
    found = [nearest_of_length(rows.where(F.size("vector") == s["size"]), rotation(s["size"], seed), s["n"], s["queries"], k)
             for s in sizes.where("queries > 0").orderBy("size").collect()]
    return reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double"))


def nearest_of_length(rows: DataFrame, turn: np.ndarray, count: int, queries: int, k: int) -> DataFrame:
    """The same for ``count`` vectors of one length, ``queries`` of them being queries."""
    blocks, query_blocks = -(-count // BLOCK_VECTORS), -(-queries // BLOCK_QUERIES)

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        return part.select("id", "vector", F.pmod(F.xxhash64(F.lit(own), "id"), F.lit(count)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks()
        flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(turn)), table.column("id").to_numpy()

    def meet(queries: pa.Table, others: pa.Table) -> pa.Table:
        if not queries.num_rows or not others.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        wanted, names = matrix(queries)
        at, found, score = search(wanted, names, *matrix(others), turn, k)
        return pa.table({"query_id": names[at], "id": found, "score": score})

    queries = dealt(rows.where("query"), "query_block", query_blocks, "block", blocks)
    others = dealt(rows, "block", blocks, "query_block", query_blocks)
    found = (queries.groupBy("query_block", "block").cogroup(others.groupBy("query_block", "block"))
             .applyInArrow(meet, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
