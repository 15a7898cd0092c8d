"""Nearest vectors through hierarchical navigable small-world graphs.

Vectors are dealt over shards of bounded size. Each shard builds a layered graph, kept as
flat arrays of neighbour numbers, and answers all queries from it; the shards' answers are
merged. Distances of what is returned are computed anew in double precision.

Equal vectors enter a graph once, with as many of their smallest IDs as an answer can hold.
That loses nothing, and a vector that a third of all rows share is one node.

Defined results: vectors that are null, empty, all zeros, or hold a null, NaN or infinite
component take no part; vectors are only compared with those of their own length; a query
never finds rows with its own ID; repeated rows, of queries too, count once; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_warehouse.llm.store import keep, ship_code

SHARD_ROWS = 8192
LINKS, BUILD_WIDTH, SEARCH_WIDTH = 16, 64, 96


class Graph:
    """A layered graph over the rows of a matrix. Layer 0 has 2 x ``LINKS`` neighbours."""

    def __init__(self, vectors: np.ndarray, width: int = SEARCH_WIDTH, seed: int = 7):
        self.width = width
        self.vectors, n = vectors.astype(np.float32), len(vectors)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        level = (-np.log(np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        self.links = [np.full((n, 2 * LINKS if l == 0 else LINKS), -1, np.int32) for l in range(level.max() + 1)]
        self.used = [np.zeros(n, np.int32) for _ in self.links]
        self.seen, self.mark = np.zeros(n, np.int64), 0
        self.entry, self.top = 0, int(level[0])
        for i in range(1, n):
            self._insert(i, int(level[i]))

    def _far(self, query: np.ndarray, norm: float, nodes: np.ndarray) -> np.ndarray:
        return self.norms[nodes] - 2 * (self.vectors[nodes] @ query) + norm

    def _look(self, query: np.ndarray, norm: float, entry: list[tuple[float, int]], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes that a walk from ``entry`` meets, nearest first."""
        self.mark += 1
        links, used, seen, mark = self.links[layer], self.used[layer], self.seen, self.mark
        todo, best = list(entry), [(-d, i) for d, i in entry]
        todo.sort()
        best.sort()
        seen[[i for _, i in entry]] = mark
        while todo:
            d, i = heappop(todo)
            if len(best) >= width and d > -best[0][0]:
                break
            near = links[i, :used[i]]
            near = near[seen[near] != mark]
            if not len(near):
                continue
            seen[near] = mark
            far = self._far(query, norm, near)
            if len(best) >= width:
                closer = far < -best[0][0]
                near, far = near[closer], far[closer]
            for d, j in zip(far.tolist(), near.tolist()):
                if len(best) < width:
                    heappush(best, (-d, j))
                elif d < -best[0][0]:
                    heapreplace(best, (-d, j))
                else:
                    continue
                heappush(todo, (d, j))
        return sorted((-d, i) for d, i in best)

    def _choose(self, found: list[tuple[float, int]], limit: int) -> np.ndarray:
        """Neighbours in different directions: each nearer to the node than to those chosen."""
        if len(found) <= limit:
            return np.array([i for _, i in found], np.int32)
        nodes = np.array([i for _, i in found])
        own = self.vectors[nodes]
        between = self.norms[nodes][:, None] + self.norms[nodes] - 2 * (own @ own.T)
        nearest, chosen, rest = np.full(len(nodes), np.inf), [], []
        for k, (d, _) in enumerate(found):
            if d < nearest[k]:
                chosen.append(k)
                np.minimum(nearest, between[k], out=nearest)
                if len(chosen) == limit:
                    break
            else:
                rest.append(k)
        return nodes[chosen + rest[:limit - len(chosen)]].astype(np.int32)

    def _insert(self, i: int, level: int) -> None:
        query, norm = self.vectors[i], float(self.norms[i])
        near = [(float(self._far(query, norm, np.array([self.entry]))[0]), self.entry)]
        for layer in range(self.top, level, -1):
            near = self._look(query, norm, near[:1], 1, layer)
        for layer in range(min(self.top, level), -1, -1):
            near = self._look(query, norm, near, BUILD_WIDTH, layer)
            chosen, links, used = self._choose(near, LINKS), self.links[layer], self.used[layer]
            links[i, :len(chosen)], used[i] = chosen, len(chosen)
            for j in chosen.tolist():
                if used[j] < links.shape[1]:
                    links[j, used[j]] = i
                    used[j] += 1
                else:
                    others = np.append(links[j], i)
                    far = self._far(self.vectors[j], float(self.norms[j]), others)
                    kept = self._choose(sorted(zip(far.tolist(), others.tolist())), links.shape[1])
                    links[j, :len(kept)], used[j] = kept, len(kept)
        if level > self.top:
            self.entry, self.top = i, level

    def search(self, query: np.ndarray) -> list[int]:
        """The ``width`` nearest nodes found, nearest first."""
        query = query.astype(np.float32)
        norm = float(query @ query)
        near = [(float(self._far(query, norm, np.array([self.entry]))[0]), self.entry)]
        for layer in range(self.top, 0, -1):
            near = self._look(query, norm, near[:1], 1, layer)
        return [i for _, i in self._look(query, norm, near, self.width, 0)]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(rows, -1)


def _answer(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])

    def run(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return schema.empty_table()
        own, asked = _matrix(shard.column("embedding"), len(shard)), _matrix(queries.column("embedding"), len(queries))
        # The graph compares in single precision, which only tells vectors apart around their mean.
        centre = own.mean(0)
        graph, ids = Graph(own - centre, max(SEARCH_WIDTH, k + 1)), shard.column("ids").to_pylist()
        out = [], [], []
        for query_id, query in zip(queries.column("query_id").to_pylist(), asked):
            near = np.array(graph.search(query - centre))
            far = np.sqrt(((own[near] - query) ** 2).sum(1))
            # All that are as near as the last one wanted, so that ties are settled by ID.
            wanted = far <= np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)]
            for i, d in zip(near[wanted].tolist(), far[wanted].tolist()):
                for column, value in zip(out, (query_id, ids[i], d)):
                    column.append(value)
        return pa.table([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)

    return run


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the ``k`` nearest.

    Both tables have ``vec_id`` and ``embedding``.
    """
    ship_code(vectors.sparkSession)
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x != 0)")

    def valid(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null and embedding is not null").where(usable)

    same = Window.partitionBy("embedding").orderBy("vec_id")
    first = valid(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct() \
        .withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
    nodes = keep(first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                 .withColumn("size", F.size("embedding")), "vectors")
    shards = nodes.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    placed = nodes.join(F.broadcast(shards), "size").select(
        "size", F.pmod(F.xxhash64("ids"), "shards").cast("int").alias("shard"), "ids", "embedding")
    asked = valid(queries).select(F.col("vec_id").cast("long").alias("query_id"), "embedding", F.size("embedding").alias("size")).distinct() \
        .join(F.broadcast(shards), "size").select(
            F.col("size").alias("size"), F.explode(F.expr("sequence(0, shards - 1)")).alias("shard"), "query_id", "embedding")
    found = placed.groupBy("size", "shard").cogroup(asked.groupBy("size", "shard")) \
        .applyInArrow(_answer(k), "query_id long, ids array<long>, score double")
    ranked = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
