"""Exact search for the largest inner products by k-d trees.

Rows are dealt out to shards, and each shard's rows are cut at medians into a tree whose nodes
know the box around their rows. A query walks a tree from the node with the best bound on, and
stops where no box can hold anything better than its k-th best row so far. That k-th score is
found in the query's own shard first and then passed on to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

LEAF_ROWS = 128
#: Rows of a shard, more only where there would be over MOST_SHARDS of them; queries of a block.
SHARD_ROWS = 8192
MOST_SHARDS = 1000
BLOCK_QUERIES = 32_768


class KdTree:
    """A tree over whole-number vectors, with each node's box and smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.low, self.high, self.first, self.range, self.children = [], [], [], [], []
        self._add(vectors, ids, 0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, vectors: np.ndarray, ids: np.ndarray, start: int, end: int) -> int:
        node, rows = len(self.range), self.order[start:end]
        low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.first.append(ids[rows].min())
        self.range.append((start, end))
        self.children.append(())
        if end - start > LEAF_ROWS:
            middle = (end - start) // 2
            self.order[start:end] = rows[np.argpartition(vectors[rows, np.argmax(high - low)], middle)]
            self.children[node] = (self._add(vectors, ids, start, start + middle), self._add(vectors, ids, start + middle, end))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each node's box allows each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but ``own``; rows that score below ``floor`` may be left out."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        ahead = [(-bounds[0], self.first[0], 0)]
        while ahead:
            bound, first, node = heapq.heappop(ahead)
            if -bound < floor or len(ids) == k and (-bound, -first) < (scores[-1], -ids[-1]):
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(ahead, (-bounds[child], self.first[child], child))
                continue
            start, end = self.range[node]
            found = self.vectors[start:end] @ query
            near = np.flatnonzero((found >= floor) & (self.ids[start:end] != own))
            if len(near):
                ids, scores = np.r_[ids, self.ids[start:end][near]], np.r_[scores, found[near]]
                top = np.lexsort([ids, -scores])[:k]
                ids, scores = ids[top], scores[top]
                if len(ids) == k:
                    floor = max(floor, scores[-1])
        return ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _search(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Searches each group (shard, block, size) of ``rows`` for its ``queries``."""
    keys = ["shard", "block", "size"]

    def group(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            tree = KdTree(held["id"].to_numpy(), _matrix(held["vector"]))
            vectors, own, floors = _matrix(asked["vector"]), asked["id"].to_numpy(), asked["floor"].to_numpy()
            bounds = tree.bounds(vectors)
            for i in range(len(asked)):
                ids, scores = tree.best(vectors[i], own[i], bounds[i], k, floors[i])
                found.append((np.full(len(ids), own[i]), ids, scores.astype(np.int64)))
        columns = [np.concatenate([x[i] for x in found] or [np.empty(0, np.int64)]) for i in range(3)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return queries.groupBy(keys).cogroup(rows.groupBy(keys)).applyInArrow(group, "query_id long, id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, id, score): for each query its ``k`` rows with the largest inner products.

    ``vectors`` and ``queries`` have (id long, vector array<long>); products must stay below 2**53.
    Ranks start at 1, equal scores go by id, and a query isn't compared with the row of its own id.
    Vectors that are null or hold a null take no part, and only vectors of one length are
    compared. A repeated id counts once. With fewer than ``k`` rows all are returned.
    """
    def valid(df: DataFrame) -> DataFrame:
        whole = df.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
        return whole.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))

    rows, asked = stored(valid(vectors), "vectors"), stored(valid(queries), "vector-queries")
    shards = min(MOST_SHARDS, max(1, round(rows.count() / shard_rows)))
    blocks = max(1, round(asked.count() / BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    rows, asked = rows.withColumn("shard", shard), asked.withColumn("block", block).withColumn("home", shard)

    at_home = asked.withColumn("floor", F.lit(float("-inf")))
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    copies = rows.withColumn("block", F.explode(numbers))
    home = stored(_search(at_home.withColumnRenamed("home", "shard"), copies, k), "vector-matches")
    kth = home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("kth"))
    passed = asked.join(kth, asked.id == kth.query_id, "left").withColumn("floor", F.coalesce("kth", F.lit(float("-inf"))))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("home"))
    away = _search(passed.withColumn("shard", F.explode(others)).select("shard", "block", "size", "id", "vector", "floor"), copies, k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return home.union(away).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
