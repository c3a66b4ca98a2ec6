"""Nearest vectors by inner product with collision-counting hashing.

Vectors are dealt into shards. A shard keeps one sorted array for each of many random
projections. For a query, a window centred on the query's own projection opens in every array
and widens step by step (virtual rehashing: wider buckets without new tables). A vector that
falls into the windows of enough arrays is a candidate, and its inner product with the query
is computed on the original components. The search ends when the candidates are numerous
enough for the wanted neighbours to be among them.

Vectors of unequal length are first made equally long by one more component, which queries
lack; the nearest vectors are then those with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.rows import one_row_each

PROJECTIONS = 64
#: Share of the projections whose window must hold a vector before it is verified.
COLLISIONS = 0.55
#: The search of a shard ends after this share of its vectors was verified.
VERIFIED = 0.4
#: First half-width of the windows, as a share of the spread of a projection, and its growth.
FIRST_WINDOW = 1.0
GROWTH = 1.1
SHARD_ROWS = 8_192
BLOCK_QUERIES = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of the vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = math.sqrt(squares.max()) or 1.0
        rest = np.sqrt(np.maximum(self.reach**2 - squares, 0))
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        values = (np.column_stack([vectors, rest]) @ self.directions).T
        self.order = np.argsort(values, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(values, self.order, axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of up to ``k`` nearest candidates, nearest first."""
        scaled = queries * (self.reach / np.sqrt(np.einsum("ij,ij->i", queries, queries)))[:, None]
        centres = (scaled @ self.directions[:-1]).T
        total, width = len(self.ids), FIRST_WINDOW * self.reach
        enough = min(total, max(25 * k, math.ceil(VERIFIED * total)))
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting = np.arange(len(queries))
        while len(waiting):
            low = np.array([np.searchsorted(row, c[waiting] - width) for row, c in zip(self.sorted, centres)])
            high = np.array([np.searchsorted(row, c[waiting] + width, side="right") for row, c in zip(self.sorted, centres)])
            for place, q in enumerate(waiting.tolist()):
                inside = np.concatenate([row[a:b] for row, a, b in zip(self.order, low[:, place].tolist(), high[:, place].tolist())])
                near = np.flatnonzero(np.bincount(inside, minlength=total) >= COLLISIONS * PROJECTIONS)
                if len(near) >= enough:
                    found[q] = self._verify(near, int(query_ids[q]), queries[q], k)
            waiting = np.array([q for q in waiting.tolist() if q not in found], dtype=np.int64)
            width *= GROWTH
        return (found[q] for q in range(len(queries)))

    def _verify(self, near: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        near = near[self.ids[near] != query_id]
        scores = self.vectors[near] @ query
        if len(near) > k:
            near = near[scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 1e-9]
        scores = (self.vectors[near] * query).sum(axis=1)
        best = np.lexsort((self.ids[near], -scores))[:k]
        return self.ids[near[best]], scores[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the inner product in double precision), ties to the smaller
    ``vec_id``. A query's own row is no candidate; other rows with equal vectors are. Vectors
    that are null, empty, zero or hold null or non-finite components take no part, and only
    vectors with the same number of components are compared. Fewer candidates than ``k`` are
    all returned. Of usable rows that repeat a ``vec_id`` the one with the smallest vector counts.
    Every shard of the vectors meets every block of queries.
    """
    data, asked = (one_row_each(df, "vec_id") for df in (
        df.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        for df in (vectors, queries)
    ))
    shards, blocks = max(1, math.ceil(data.count() / SHARD_ROWS)), max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)
        return df.select("*", F.size("embedding").alias("length"), place, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if held.num_rows and wanted.num_rows:
            index = CollisionIndex(held["vec_id"].to_numpy(), _matrix(held["embedding"]))
            query_ids = wanted["vec_id"].to_numpy()
            found = [(query_id, *hits) for query_id, hits in zip(query_ids, index.search(query_ids, _matrix(wanted["embedding"]), k))]
        empty = [(0, np.empty(0, np.int64), np.empty(0))]
        return pa.table({
            "query_id": np.repeat(np.array([q for q, _, _ in found or empty], dtype=np.int64), [len(ids) for _, ids, _ in found or empty]),
            "vec_id": np.concatenate([ids for _, ids, _ in found or empty]),
            "score": np.concatenate([scores for _, _, scores in found or empty]),
        })

    keys = ["shard", "block", "length"]
    pairs = dealt(data, "shard", shards, "block", blocks).groupBy(*keys).cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
