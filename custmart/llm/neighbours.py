"""Approximate nearest neighbours from robustly pruned graphs, one per shard.

Vectors are dealt into shards of bounded size. In each shard a directed graph
is built by inserting vectors in batches: a greedy search in the graph so far
proposes neighbours, and pruning drops a candidate when one already chosen is
clearly closer to it than the new vector is, which keeps edges in all
directions. A query walks each shard's graph with a beam, and the shards'
best answers are merged.

Equal vectors are one node, however many rows share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custmart.llm.storage import stored

SHARD_ROWS = 8192
QUERY_ROWS = 8192
DEGREE = 32
BEAM = 64
SEARCH_BEAM = 128
RELAXATION = 1.2
BATCH = 512


def squared(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its own row of vectors; no vector (-1) is infinitely far."""
    gap = vectors[ids] - points[:, None]
    return np.where(ids < 0, np.inf, np.einsum("ijk,ijk->ij", gap, gap))


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, points: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes met from ``start``, nearest first, for all points at once."""
    rows = np.arange(len(points))[:, None]
    seen = np.zeros((len(points), len(vectors) + 1), bool)  # the last column stands for no node
    seen[:, [start, -1]] = True
    ids = np.full((len(points), width), -1)
    ids[:, 0] = start
    far = squared(vectors, ids, points)
    open_ = far < np.inf
    while (left := np.flatnonzero(open_.any(axis=1))).size:
        nearest = open_[left].argmax(axis=1)
        open_[left, nearest] = False
        new = graph[ids[left, nearest]]
        new = np.where(seen[rows[left], new], -1, new)
        seen[rows[left], new] = True
        all_ids = np.hstack([ids[left], new])
        all_far = np.hstack([far[left], squared(vectors, new, points[left])])
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        pick = np.arange(len(left))[:, None]
        ids[left], far[left] = all_ids[pick, order], all_far[pick, order]
        open_[left] = np.hstack([open_[left], new >= 0])[pick, order]
    return ids, far


def prune(vectors: np.ndarray, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours of each node among its candidates."""
    ids = np.where(ids == nodes[:, None], -1, ids)
    far = squared(vectors, ids, vectors[nodes])
    left = far < np.inf
    out = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        nearest = np.where(left, far, np.inf).argmin(axis=1)
        some = left[rows, nearest]
        if not some.any():
            break
        chosen = ids[rows, nearest]
        out[some, k] = chosen[some]
        covered = RELAXATION**2 * squared(vectors, ids, vectors[chosen]) <= far
        left &= ~covered & (ids != chosen[:, None])
    return out


def build(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Graph over distinct vectors (DEGREE neighbours a row, -1 for none) and its entry node."""
    middle = vectors - vectors.mean(axis=0)
    start = int((middle * middle).sum(axis=1).argmin())
    graph = np.full((len(vectors), DEGREE), -1)
    order = np.random.default_rng(0).permutation(len(vectors))
    order = np.append(start, order[order != start])
    done = 1
    while done < len(order):
        nodes = order[done:done + min(BATCH, done)]
        done += len(nodes)
        met, _ = beam_search(vectors, graph, start, vectors[nodes], BEAM)
        graph[nodes] = prune(vectors, nodes, np.hstack([met, np.broadcast_to(nodes[:64], (len(nodes), len(nodes[:64])))]))
        # Each neighbour gets an edge back; where that is too many, its edges are pruned anew.
        source, target = np.repeat(nodes, DEGREE), graph[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, (target, first, n) = source[by], np.unique(target[by], return_index=True, return_counts=True)
        for group in np.array_split(np.argsort(n), -(-len(n) // 128)):
            new = np.full((len(group), int(n[group].max())), -1)
            for row, g in zip(new, group):
                row[:n[g]] = source[first[g]:first[g] + n[g]]
            new = np.where((new[:, :, None] == graph[target[group]][:, None]).any(axis=2), -1, new)
            graph[target[group]] = _joined(vectors, target[group], np.hstack([graph[target[group]], new]))
    return graph, start


def _joined(vectors: np.ndarray, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    packed = np.take_along_axis(ids, np.argsort(ids < 0, axis=1, kind="stable"), axis=1)
    out = packed[:, :DEGREE].copy()
    full = (packed[:, DEGREE:] >= 0).any(axis=1)
    if full.any():
        out[full] = prune(vectors, nodes[full], packed[full])
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _index(key: tuple, table: pa.Table) -> pa.Table:
    vectors = _matrix(table.column("vector"))
    nodes = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    first = np.unique(nodes, return_index=True)[1]
    graph, start = build(vectors[first])
    links = pa.array(list(graph[nodes].astype(np.int32)), pa.list_(pa.int32()))
    return table.append_column("node", pa.array(nodes)).append_column("links", links).append_column(
        "entry", pa.array(nodes == start))


def _search(k: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(shard) and len(queries):
            node, ids = shard.column("node").to_numpy(), shard.column("vec_id").to_numpy()
            order = np.lexsort((ids, node))
            ids, first = ids[order], np.searchsorted(node[order], np.arange(node.max() + 2))
            one = order[first[:-1]]
            vectors, graph = _matrix(shard.column("vector"))[one], _matrix(shard.column("links"))[one]
            start = int(node[shard.column("entry").to_numpy().argmax()])
            own, points = queries.column("query_id").to_numpy(), _matrix(queries.column("vector"))
            for lo in range(0, len(points), BATCH):
                near, _ = beam_search(vectors, graph, start, points[lo:lo + BATCH], SEARCH_BEAM)
                for query, point, nodes in zip(own[lo:lo + BATCH], points[lo:lo + BATCH], near):
                    nodes = nodes[nodes >= 0]
                    gap = vectors[nodes] - point
                    far = np.repeat(np.sqrt((gap * gap).sum(axis=1)), first[nodes + 1] - first[nodes])
                    rows = np.concatenate([ids[first[x]:first[x + 1]] for x in nodes])
                    far, rows = far[rows != query], rows[rows != query]
                    best = np.lexsort((rows, far))[:k]
                    found += zip([query] * len(best), rows[best], far[best])
        columns = list(zip(*found)) or [()] * 3
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; score is the Euclidean distance in
    double precision, ties go to the smaller vec_id. Vectors that are null,
    zero, or hold null or non-finite numbers take no part, nor do rows without
    vec_id. Vectors are compared with those of their own length only. Rows
    repeated in full count once.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
              .filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
              .filter("not exists(vector, x -> isnan(x) or abs(x) = double('infinity'))").filter(length > 0).distinct())
    usable = stored(usable, "vectors")
    # A query needs at most k rows of one vector besides its own.
    same = Window.partitionBy("vector").orderBy("vec_id")
    needed = usable.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    index = stored(needed.select("vec_id", "vector", shard.alias("shard"), F.size("vector").alias("width"))
                   .groupBy("shard", "width").applyInArrow(
                       _index, "vec_id long, vector array<double>, shard int, width int, node long, links array<int>, entry boolean"),
                   "graphs")
    queries = usable.filter("is_query").select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("width"))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", every(shards))
    keys = ["shard", "width", "block"]
    found = index.withColumn("block", every(blocks)).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
