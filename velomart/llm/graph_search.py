"""Approximate nearest neighbours by inner product on a robust-pruned directed graph.

The vectors are cut into shards that fit a task, and each shard gets a graph.  Vectors
enter it in growing batches: a greedy beam search over the graph so far proposes
neighbours, and relaxed distance pruning keeps those that no kept neighbour is much
nearer to, so edges lead in diverse directions.  Each query then walks every shard's
graph with a beam, and the best of all shards are its answer.

The largest inner product becomes the smallest distance through one more component that
brings all vectors of a shard to the same norm.  Equal vectors share one node, so a very
frequent vector neither crowds the graph nor breaks ties.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.vectors import best, blocks_needed, in_block, matrix, meet, usable_vectors

#: Edges that pruning leaves a node, and the most it may gather before it is pruned again.
DEGREE, ROOM = 32, 64
#: Nodes that a search keeps in sight while the graph grows, and when it answers a query.
BUILD_BEAM, QUERY_BEAM = 64, 128
#: How many times nearer to a kept neighbour than to the node a candidate must be to be left out.
RELAXATION = 1.2
#: Searches that run side by side in numpy, and nodes that each of them visits in one step.
SIDE_BY_SIDE, STEP = 256, 4

_INDEX = "dim int, shard int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Graph(NamedTuple):
    points: np.ndarray
    squares: np.ndarray
    edges: np.ndarray


def beam_search(graph: Graph, queries: np.ndarray, beam: int, start: int = 0) -> np.ndarray:
    """The ``beam`` nearest nodes that a greedy walk from ``start`` finds for each query, -1 where fewer."""
    n, rows = len(queries), np.arange(len(queries))
    ids = np.full((n, beam), -1, np.int32)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(graph.points) + 1), bool)  # the last column stands for "no node"
    seen[:, -1] = True
    ids[:, 0], far[:, 0], seen[:, start] = start, graph.squares[start] - 2 * queries @ graph.points[start], True
    while len(rows):
        open_ = ~done[rows] & (ids[rows] >= 0)
        rows, open_ = rows[open_.any(1)], open_[open_.any(1)]
        if not len(rows):
            break
        at = np.argsort(~open_, axis=1, kind="stable")[:, :STEP]
        chosen = np.where(np.take_along_axis(open_, at, 1), ids[rows[:, None], at], -1)
        done[rows[:, None], at] = True
        near = np.where(chosen[:, :, None] >= 0, graph.edges[chosen], -1).reshape(len(rows), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[rows[:, None], near]] = -1
        near = -np.sort(-near, axis=1)[:, :max(1, int((near >= 0).sum(1).max()))]
        seen[rows[:, None], near] = True
        away = graph.squares[near] - 2 * np.matmul(graph.points[near], queries[rows, :, None])[:, :, 0]
        away[near < 0] = np.inf
        both = np.concatenate([far[rows], away], 1)
        order = np.argsort(both, axis=1)[:, :beam]
        far[rows] = np.take_along_axis(both, order, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], near], 1), order, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(near.shape, bool)], 1), order, 1)
    return ids


def prune(graph: Graph, nodes: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """For each node at most DEGREE of its ``offered`` neighbours, nearest first and in diverse directions."""
    offered = np.sort(offered, axis=1)
    unfit = (offered < 0) | (offered == nodes[:, None])
    unfit[:, 1:] |= offered[:, 1:] == offered[:, :-1]
    there = graph.points[offered]
    away = np.square(there - graph.points[nodes][:, None]).sum(2)
    away[unfit] = np.inf
    order = np.argsort(away, axis=1)
    offered, away = np.take_along_axis(offered, order, 1), np.take_along_axis(away, order, 1)
    there = np.take_along_axis(there, order[:, :, None], 1)
    squares, alive, rows = np.square(there).sum(2), np.isfinite(away), np.arange(len(nodes))
    kept = np.full((len(nodes), ROOM), -1, np.int32)
    for i in range(DEGREE):
        if not alive.any():
            break
        pick = alive.argmax(1)
        some = alive[rows, pick]
        kept[some, i] = offered[some, pick[some]]
        apart = squares + squares[rows, pick][:, None] - 2 * np.matmul(there, there[rows, pick][:, :, None])[:, :, 0]
        alive &= RELAXATION ** 2 * apart > away
        alive[rows, pick] = False
    return kept


def build_graph(points: np.ndarray) -> Graph:
    """The graph over ``points``; searches start at node 0."""
    graph = Graph(points, np.square(points).sum(1), np.full((len(points), ROOM), -1, np.int32))
    at = 1
    while at < len(points):
        new = np.arange(at, min(len(points), at + min(at, SIDE_BY_SIDE)))
        graph.edges[new] = prune(graph, new, beam_search(graph, points[new], BUILD_BEAM))
        source, place = np.nonzero(graph.edges[new] >= 0)
        _lead_back(graph, graph.edges[new][source, place], new[source])
        at = new[-1] + 1
    return graph


def _lead_back(graph: Graph, nodes: np.ndarray, to: np.ndarray) -> None:
    """Add the edges nodes -> to, a few per node at a time, and prune the nodes that run out of room."""
    order = np.argsort(nodes, kind="stable")
    nodes, to = nodes[order], to[order]
    while len(nodes):
        turn = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
        used = (graph.edges[nodes] >= 0).sum(1)
        fits = used + turn < ROOM
        graph.edges[nodes[fits], (used + turn)[fits]] = to[fits]
        nodes, to = nodes[~fits], to[~fits]
        full = np.unique(nodes)
        for part in np.array_split(full, 1 + len(full) // SIDE_BY_SIDE):
            graph.edges[part] = prune(graph, part, graph.edges[part])


def _build_shard(shard: pa.Table) -> pa.Table:
    dim, ids = shard["dim"][0].as_py(), shard["vec_id"].to_numpy()
    vectors = matrix(shard["vector"], dim) + 0.0  # turns -0.0 into 0.0
    _, first, node = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * dim))).ravel(),
                               return_index=True, return_inverse=True)
    mixed = np.random.default_rng(len(first)).permutation(len(first))
    place = np.empty_like(mixed)
    place[mixed] = np.arange(len(mixed))
    vectors, node = vectors[first[mixed]], place[node]
    by_node = np.lexsort((ids, node))
    ends = np.searchsorted(node[by_node], np.arange(len(first) + 1))
    squares = np.square(vectors).sum(1)
    size = np.sqrt(squares.max())
    level = np.sqrt(np.maximum(0, size ** 2 - squares))
    edges = build_graph((np.column_stack([vectors, level]) / size).astype(np.float32)).edges
    used = edges >= 0
    return pa.table({
        "dim": pa.array(np.full(len(first), dim, np.int32)),
        "shard": pa.array(np.full(len(first), shard["shard"][0].as_py(), np.int32)),
        "node": pa.array(np.arange(len(first), dtype=np.int32)),
        "vec_ids": pa.ListArray.from_arrays(ends.astype(np.int32), ids[by_node]),
        "vector": pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * dim, vectors.ravel()),
        "neighbours": pa.ListArray.from_arrays(np.append(0, used.sum(1).cumsum()).astype(np.int32), edges[used]),
    })


def graph_index(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The graph over all usable vectors of ``table``: a row for each different vector of a shard.

    Columns: dim and shard, which name the graph; node; vec_ids, all ids with this
    vector, ascending; vector; neighbours, the nodes that its edges lead to.  Write it as
    a table to search it more than once.  Rows whose id is null, or whose vector is null,
    empty, zero or holds null or non-finite components, are left out.
    """
    vectors = usable_vectors(table, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    shards = blocks_needed(vectors)
    return vectors.withColumn("shard", in_block(shards)).groupBy("dim", "shard").applyInArrow(_build_shard, _INDEX)


def search_graph(index: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "embedding",
                 beam: int = QUERY_BEAM) -> DataFrame:
    """About the ``k`` vectors of ``index`` with the largest inner product for each query.

    Returns (query_id, rank from 1, vec_id, score), ties to the smaller vec_id; a row with
    the query's own id is no candidate.  Scores are exact.  Queries are left out by the
    same rules as vectors of the index, repeated ones count once, and those of a length
    that the index lacks find nothing.
    """
    asked = usable_vectors(queries, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search(asks: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(asks) or not len(shard):
            return _FOUND.empty_table()
        dim, shard = asks["dim"][0].as_py(), shard.sort_by("node")
        vectors, wanted = matrix(shard["vector"], dim), matrix(asks["vector"], dim)
        squares = np.square(vectors).sum(1)
        size = np.sqrt(squares.max())
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, size ** 2 - squares))]) / size
        edges = np.full((len(points), ROOM), -1, np.int32)
        lists = shard["neighbours"].combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        edges[np.arange(ROOM) < counts[:, None]] = lists.flatten().to_numpy()
        graph = Graph(points.astype(np.float32), np.square(points).sum(1).astype(np.float32), edges)
        ids = shard["vec_ids"].combine_chunks()
        every, ends = ids.flatten().to_numpy(), np.append(0, np.diff(ids.offsets.to_numpy()).cumsum())
        own, out = asks["vec_id"].to_numpy(), []
        for start in range(0, len(wanted), SIDE_BY_SIDE):
            part = wanted[start:start + SIDE_BY_SIDE]
            units = part / np.sqrt(np.square(part).sum(1))[:, None]
            near = beam_search(graph, np.column_stack([units, np.zeros(len(part))]).astype(np.float32), max(beam, k + 1))
            for query, me, nodes in zip(part, own[start:], near):
                nodes = nodes[nodes >= 0]
                scores = np.einsum("ij,j->i", vectors[nodes], query)
                taken = np.minimum(np.diff(ends)[nodes], k + 1)  # the smallest ids win ties
                first = np.repeat(ends[nodes] - np.append(0, taken.cumsum()[:-1]), taken)
                found, scores = every[first + np.arange(taken.sum())], np.repeat(scores, taken)
                top = np.lexsort((found, -scores))
                top = top[found[top] != me][:k]
                out.append((np.full(len(top), me), found[top], scores[top]))
        return pa.table([np.concatenate(x) for x in zip(*out)], schema=_FOUND)

    found = meet(asked, blocks_needed(asked), index, shards, search, "query_id long, vec_id long, score double")
    return best(found, k)
