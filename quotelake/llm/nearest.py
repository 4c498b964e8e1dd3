"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

A hash string has one bit per random direction: the side of the vectors' median on which a vector
lies. Every tree has directions of its own and keeps the strings of an index shard sorted, so the
vectors that share a prefix with a query stand together, whatever the length of that prefix. A search
goes down each tree to the longest match and then up all trees at once, one bit at a time, until enough
candidates are found; these are compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import stored

BITS = 24
#: Components of the vectors of one index shard, and of the queries that one pass over the index takes.
SHARD_VALUES = 1 << 22
PASS_VALUES = 1 << 22
#: Queries whose prefixes are looked up together.
QUERY_ROWS = 1024
#: Fewer candidates are never compared, so small shards are searched in full.
LEAST_CANDIDATES = 512


class Forest:
    """Sorted hash strings of some vectors, ``trees`` times."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self.vectors = vectors
        self.trees = []
        rng = np.random.default_rng(seed)
        for _ in range(trees):
            directions = rng.standard_normal((vectors.shape[1], BITS), np.float32)
            sides = vectors @ directions
            middle = np.median(sides, 0)
            codes = self._code(sides > middle)
            order = np.argsort(codes, kind="stable")
            self.trees.append((directions, middle, codes[order], order))

    @staticmethod
    def _code(bits: np.ndarray) -> np.ndarray:
        return bits @ (1 << np.arange(BITS - 1, -1, -1))

    def matches(self, queries: np.ndarray) -> np.ndarray:
        """Borders of the sorted strings that share a prefix: by tree, prefix length, start or end, and query."""
        cut = BITS - np.arange(BITS + 1)[:, None]
        found = []
        for directions, middle, codes, _ in self.trees:
            prefix = self._code(queries @ directions > middle) >> cut
            found.append([np.searchsorted(codes, prefix << cut), np.searchsorted(codes, (prefix + 1) << cut)])
        return np.array(found).swapaxes(1, 2)

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query, the vectors of the longest shared prefixes that hold at least ``enough`` of them."""
        borders = self.matches(queries)
        held = (borders[:, :, 1] - borders[:, :, 0]).sum(0)
        deepest = (held >= enough).cumsum(0).argmax(0)
        for q, length in enumerate(deepest):
            chosen = np.zeros(len(self.vectors), bool)
            for length in range(length, -1, -1):
                for (_, _, _, order), (start, end) in zip(self.trees, borders[:, length, :, q]):
                    chosen[order[start:end]] = True
                if np.count_nonzero(chosen) >= enough:
                    break
            yield np.flatnonzero(chosen)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))).astype(np.float32)


def cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of the query with every vector, in double precision."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, trees: int, share: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Query ids, vector ids and cosines of each query's ``k`` nearest found in one shard, some queries at a time."""
    units = _unit(vectors)
    forest = Forest(units, trees)
    enough = min(len(ids), max(int(share * len(ids)), LEAST_CANDIDATES))
    for at in range(0, len(queries), QUERY_ROWS):
        some, own, found = queries[at : at + QUERY_ROWS], query_ids[at : at + QUERY_ROWS], []
        goals = _unit(some)
        for query_id, query, goal, near in zip(own, some, goals, forest.candidates(goals, enough)):
            near = near[ids[near] != query_id]
            if len(near) > k:
                # The rough order is sure up to its rounding; what may belong to the first k is computed exactly.
                rough = units[near] @ goal
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-5]
            exact = cosine(query, vectors[near])
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], exact[best]))
        yield tuple(np.concatenate(c) for c in zip(*found))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of an ``id``, ``vector`` batch, for each length of vectors.

    Vectors are divided by a power of two near their largest component: no digit is lost, squares cannot
    overflow, and cosines stay the same.
    """
    lengths = batch["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        part = batch.filter(pa.array(lengths == length))
        vectors = part["vector"].flatten().to_numpy().astype(np.float64).reshape(-1, length)
        yield part["id"].to_numpy(), np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _collected(batches: Iterator[pa.RecordBatch], values: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joins batches into matrices of one length with about so many components."""
    waiting: dict[int, list] = {}
    for batch in batches:
        for ids, vectors in _by_length(batch):
            parts = waiting.setdefault(vectors.shape[1], [])
            parts.append((ids, vectors))
            if sum(v.size for _, v in parts) >= values:
                yield tuple(np.concatenate(c) for c in zip(*waiting.pop(vectors.shape[1])))
    for parts in waiting.values():
        yield tuple(np.concatenate(c) for c in zip(*parts))


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 5, trees: int = 32, share: float = 0.5
) -> DataFrame:
    """Each query's ``k`` nearest rows of ``table`` by cosine: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    ``queries`` has the same two columns; a row is no neighbour of the query that has its id. Ties go to
    the smaller id. All rows are indexed. ``share`` is the part of the index that is compared exactly:
    vectors in clear groups are found with a small one, vectors without any structure need about half of
    the index for nine in ten right neighbours. Small shards are compared in full.

    Null, zero and empty vectors, those with components that are null or not finite, and rows without an
    id take no part. Vectors meet only those of their own length. Repeated rows count once; of several
    vectors under one id, the nearest counts. Of equal vectors, only the ``k`` + 1 smallest ids can be
    among the nearest, so no more are indexed. An empty table, or no queries, gives no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).filter(usable).distinct()

    copies = Window.partitionBy("hash", "vector").orderBy("id")
    numbered = clean(table).withColumn("hash", F.xxhash64("vector")).withColumn("copy", F.row_number().over(copies))
    index = stored(numbered.filter(F.col("copy") <= k + 1).select("id", "vector"), "vector-index")

    asked = stored(clean(queries), "vector-queries")
    size = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    passes = -(-size // PASS_VALUES)
    found = []
    for turn in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow()
        goals = {vectors.shape[1]: (ids, vectors) for ids, vectors in _collected(part.to_batches(), float("inf"))}

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, vectors in _collected(batches, SHARD_VALUES):
                if vectors.shape[1] in goals:
                    for columns in search_shard(ids, vectors, *goals[vectors.shape[1]], k, trees, share):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

        found.append(stored(index.mapInArrow(search, "query_id long, id long, score double"), "neighbours"))
    if not found:
        found = [index.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).filter("false")]
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    pairs = functools.reduce(DataFrame.union, found).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return pairs.withColumn("rank", F.row_number().over(nearest_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
