"""Approximate nearest neighbours by largest inner product, with one small-world graph per shard.

Equal vectors are indexed once, with their smallest ids, so a common vector neither
crowds the graph nor hides its neighbours.  Distinct vectors are dealt into shards of
bounded size.  A shard's graph is a few flat arrays of neighbour numbers, one per
level.  Queries go to the shards in blocks of bounded size, each shard returns its
nearest, and a merge per query keeps the best; scores are exact inner products in
double precision.

Vectors that are null, zero or hold a null or non-finite number take no part, neither
as queries nor as candidates; vectors of different length are never compared.
Repeated rows count once.  Ties go to the smaller id.  An empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from cobbler.tables import read_table
from cobbler.workspace import checkpoint_root

SHARD_ROWS = 4_000        # distinct vectors in a graph
BLOCK_ROWS = 4_000        # queries sent to a graph together
LINKS = 16                # neighbours on the upper levels; the lowest has twice as many
BUILD_WIDTH = 60          # candidates kept while a vector looks for its neighbours
SEARCH_WIDTH = 150        # candidates kept at least while a query is answered
PER_RESULT = 4            # candidates kept at least for each vector asked for


class Graph:
    """Vectors in insertion order; level k holds the first `sizes[k]` of them and their neighbours."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        norms = (vectors ** 2).sum(axis=1)
        # One more number gives all vectors the same length: the largest inner product is then the nearest.
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
        if levels is not None:
            self.levels = levels
            return
        sizes = [max(1, len(vectors) // LINKS ** k) for k in range(1 + int(math.log(max(len(vectors), 1), LINKS)))]
        self.levels = [np.full((n, LINKS * (1 + (k == 0))), -1, np.int32) for k, n in enumerate(sizes)]
        for i in range(1, len(vectors)):
            self._insert(i)

    def _insert(self, i: int) -> None:
        point, start = self.points[i], 0
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            if i >= len(level):
                start = self._nearest(point, start, k, 1)[0][1]
                continue
            near = self._nearest(point, start, k, BUILD_WIDTH)
            start = near[0][1]
            chosen = self._diverse(np.array([j for _, j in near]), np.array([s for s, _ in near]), LINKS)
            level[i, :len(chosen)] = chosen
            for j in chosen.tolist():
                row = level[j]
                if row[-1] < 0:
                    row[np.argmax(row < 0)] = i
                else:
                    others = np.append(row, i)
                    scores = self.points[others] @ self.points[j]
                    order = np.argsort(-scores)
                    kept = self._diverse(others[order], scores[order], len(row))
                    row[:] = -1
                    row[:len(kept)] = kept

    def _diverse(self, near: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """Neighbours that are nearer to the point than to each other, then the nearest of the rest."""
        if len(near) <= most:
            return near
        between = self.points[near] @ self.points[near].T
        chosen, rest, closest = [], [], np.full(len(near), -np.inf, np.float32)
        for j in range(len(near)):
            if closest[j] < scores[j]:
                chosen.append(j)
                if len(chosen) == most:
                    break
                np.maximum(closest, between[j], out=closest)
            else:
                rest.append(j)
        return near[(chosen + rest)[:most]]

    def _nearest(self, point: np.ndarray, start: int, k: int, width: int) -> list[tuple[float, int]]:
        """Up to `width` near nodes of level k as (score, node), best first."""
        level, seen = self.levels[k], np.zeros(len(self.levels[k]), bool)
        seen[start] = True
        score = float(self.points[start] @ point)
        best, waiting = [(score, start)], [(-score, start)]
        while waiting:
            score, node = heappop(waiting)
            if len(best) == width and -score < best[0][0]:
                break
            new = level[node]
            new = new[new >= 0]
            new = new[~seen[new]]
            seen[new] = True
            for s, j in zip((self.points[new] @ point).tolist(), new.tolist()):
                if len(best) < width:
                    heappush(best, (s, j))
                    heappush(waiting, (-s, j))
                elif s > best[0][0]:
                    heapreplace(best, (s, j))
                    heappush(waiting, (-s, j))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> list[int]:
        """Nodes near a query, best first."""
        point, start = np.append(query, 0).astype(np.float32), 0
        for k in reversed(range(1, len(self.levels))):
            start = self._nearest(point, start, k, 1)[0][1]
        return [j for _, j in self._nearest(point, start, 0, width)]


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`(id, vector array<double>, dims)` of the rows that can be compared."""
    v = F.col("vector")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
            .withColumn("dims", F.size(v).cast("long")))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: vectors, ids and the graph as flat arrays.  `vectors` comes from `usable`."""
    same = Window.partitionBy("dims", "vector").orderBy("id")
    distinct = (vectors.withColumn("place", F.dense_rank().over(same)).filter(F.col("place") <= k + 1)
                .groupBy("dims", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    shards = vectors.count() // SHARD_ROWS + 1

    def build(table: pa.Table) -> pa.Table:
        data = np.array(table.column("vector").combine_chunks().flatten()).reshape(len(table), -1)
        graph = Graph(data)
        return pa.Table.from_pydict({
            "dims": [data.shape[1]], "shard": [table.column("shard")[0].as_py()], "vectors": [data.tobytes()],
            "ids": [table.column("ids").to_pylist()], "levels": [[level.tobytes() for level in graph.levels]]})

    return (distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
            .groupBy("dims", "shard").applyInArrow(build, "dims long, shard long, vectors binary, ids array<array<long>>, levels array<binary>"))


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query but itself: `(query_id, rank, vec_id, score)`.  `queries` comes from `usable`."""
    blocks = queries.count() // BLOCK_ROWS + 1
    blocked = (queries.distinct().withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
               .groupBy("dims", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(blocked, ["dims", "block"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                data = np.frombuffer(one["vectors"].as_py()).reshape(-1, one["dims"].as_py())
                ids, levels = one["ids"].as_py(), [np.frombuffer(b, np.int32) for b in one["levels"].as_py()]
                graph = Graph(data, [b.reshape(-1, LINKS * (1 + (i == 0))) for i, b in enumerate(levels)])
                found = []
                for query in one["queries"].as_py():
                    vector = np.array(query["vector"])
                    near = graph.search(vector, max(SEARCH_WIDTH, PER_RESULT * k))
                    scores = (data[near] * vector).sum(axis=1).tolist()
                    ranked = sorted((-s, i) for s, j in zip(scores, near) for i in ids[j] if i != query["id"])[:k]
                    found += [(query["id"], i, -s) for s, i in ranked]
                query_id, vec_id, score = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score, pa.float64())],
                                                 names=["query_id", "vec_id", "score"])

    # One task for each graph and block: searching takes far longer than moving them.
    tasks = pairs.repartition(max(1, index.count() * blocks))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tasks.mapInArrow(answer, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    checkpoint_root(spark)
    vectors = usable(read_table(spark, tables, "embeddings"))
    return search_index(build_index(vectors, 20).checkpoint(), vectors.filter(F.col("id") % 20 == 0), 20)
