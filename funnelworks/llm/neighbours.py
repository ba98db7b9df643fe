"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Each shard holds a graph over its distinct vectors. A greedy search from a central
vector proposes neighbours for every vector. Pruning keeps a proposal only if no kept
neighbour is much nearer to it than the vector itself, so edges point in different
directions and some are long. Queries walk the graph with a beam.

One more component makes all vectors equally long, which turns the largest inner
product into the smallest distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.vectors import same_width, search_shards, usable_vectors

SHARD_ROWS = 8192
DEGREE = 28
BUILD_BEAM = 48
SEARCH_BEAM = 128
SLACK = 1.2
_BATCH = 512
_EXPANDED = 4


@dataclass
class Graph:
    """Distinct vectors with their edges, and the keys of the rows that share each."""

    keys: np.ndarray
    begins: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    edges: np.ndarray
    entry: int


def _distances(points: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of ``ids``, less the query's square."""
    near = points[ids]
    return np.einsum("brd,brd->br", near, near) - 2 * np.matmul(near, queries[:, :, None])[:, :, 0]


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The nearest points met by each query on its way, nearest first; -1 where there are fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    ids[:, 0], done[:, 0] = entry, False
    far[:, 0] = _distances(points, queries, ids[:, :1])[:, 0]
    while not done.all():
        open_ = np.where(done, np.inf, far)
        pick = np.argpartition(open_, min(_EXPANDED, beam - 1), axis=1)[:, :_EXPANDED]
        live = np.take_along_axis(open_, pick, 1) < np.inf
        np.put_along_axis(done, pick, True, 1)
        new = np.where(live[:, :, None], edges[np.take_along_axis(ids, pick, 1)], -1).reshape(n, -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        gap = np.where(new < 0, np.inf, _distances(points, queries, new)).astype(np.float32)
        every = np.concatenate((far, gap), 1)
        keep = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        far = np.take_along_axis(every, keep, 1)
        ids = np.take_along_axis(np.concatenate((ids, new), 1), keep, 1)
        done = np.take_along_axis(np.concatenate((done, new < 0), 1), keep, 1) | ~np.isfinite(far)
    order = np.argsort(far, axis=1)
    return np.take_along_axis(np.where(np.isfinite(far), ids, -1), order, 1)


def robust_prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` diverse neighbours for each of ``own`` from its proposals."""
    proposed = np.sort(proposed, axis=1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    proposed[proposed == own[:, None]] = -1
    near, centre = points[proposed], points[own]
    squares = np.einsum("bcd,bcd->bc", near, near)
    gap = squares - 2 * np.matmul(near, centre[:, :, None])[:, :, 0] + np.einsum("bd,bd->b", centre, centre)[:, None]
    gap = np.where(proposed < 0, np.inf, gap)
    kept = np.full((len(own), degree), -1)
    rows, left = np.arange(len(own)), gap.copy()
    for turn in range(degree):
        best = left.argmin(1)
        live = left[rows, best] < np.inf
        if not live.any():
            break
        kept[live, turn] = proposed[rows, best][live]
        chosen = near[rows, best]
        between = squares + squares[rows, best][:, None] - 2 * np.matmul(near, chosen[:, :, None])[:, :, 0]
        left[SLACK**2 * between <= gap] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(keys: np.ndarray, vectors: np.ndarray) -> Graph:
    """Index a shard. Equal vectors share one point, so that copies don't crowd the graph."""
    order = np.argsort(keys, kind="stable")
    keys, vectors = keys[order], np.ascontiguousarray(vectors[order])
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    members = np.argsort(group.ravel(), kind="stable")
    begins = np.concatenate(([0], np.cumsum(np.bincount(group.ravel()))))
    squares = np.einsum("nd,nd->n", distinct, distinct)
    extra = np.sqrt(np.maximum(squares.max() - squares, 0))
    points = np.concatenate((distinct, extra[:, None]), 1)
    points = (points / np.sqrt(squares.max())).astype(np.float32)
    n, random = len(points), np.random.default_rng(11)
    edges = random.integers(0, n, (n, DEGREE))
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    for batch in np.array_split(random.permutation(n), -(-n // _BATCH)):
        met = beam_search(points, edges, entry, points[batch], min(BUILD_BEAM, n))
        edges[batch] = robust_prune(points, batch, np.concatenate((met, edges[batch]), 1), DEGREE)
        # Edges are added in both directions; lists that grow too long are pruned again.
        to, back = edges[batch].ravel(), np.repeat(batch, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        for _ in range(DEGREE):
            if not len(to):
                break
            place = np.argsort(to, kind="stable")
            to, back = to[place], back[place]
            turn = np.arange(len(to)) - np.searchsorted(to, to)
            first = turn < DEGREE
            nodes, where = np.unique(to[first], return_inverse=True)
            more = np.full((len(nodes), DEGREE), -1)
            more[where, turn[first]] = back[first]
            edges[nodes] = robust_prune(points, nodes, np.concatenate((edges[nodes], more), 1), DEGREE)
            to, back = to[~first], back[~first]
    return Graph(keys[members], begins, distinct, points, edges, entry)


def search_graph(graph: Graph, keys: np.ndarray, queries: np.ndarray, k: int):
    """Places of the queries, keys and exact inner products of the ``k`` best rows found for each."""
    places, found, scores = [], [], []
    vectors, queries = same_width(graph.vectors, queries)
    size = np.diff(graph.begins)
    for first in range(0, len(queries), _BATCH):
        own = queries[first : first + _BATCH]
        lengths = np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-300)
        flat = (own / lengths)[:, : graph.vectors.shape[1]]
        flat = np.concatenate((flat, np.zeros((len(own), 1))), 1).astype(np.float32)
        met = beam_search(graph.points, graph.edges, graph.entry, flat, min(max(SEARCH_BEAM, 2 * k), len(graph.points)))
        for row in range(len(own)):
            near = met[row][met[row] >= 0]
            products = (vectors[near] * own[row]).sum(1)
            # k + 1 rows, as the query's own may be one of them.
            take = np.minimum(size[near], k + 1)
            begin = np.repeat(graph.begins[near] - np.cumsum(take) + take, take)
            ids = graph.keys[begin + np.arange(take.sum())]
            products = np.repeat(products, take)
            other = ids != keys[first + row]
            best = np.lexsort((ids[other], -products[other]))[:k]
            places.append(np.full(len(best), first + row))
            found.append(ids[other][best])
            scores.append(products[other][best])
    return tuple(np.concatenate(x) for x in (places, found, scores))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` rows with the largest inner product for each query, itself excepted.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero, or hold null
    or non-finite components take no part; shorter vectors count as ending in zeros.
    Rows that repeat a key are separate candidates, but none of a query's own key.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    sides = [usable_vectors(side, lambda x: x).filter(nonzero) for side in (rows, queries)]
    return search_shards(*sides, k, SHARD_ROWS, build_graph, search_graph, "double")


def nearest_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding among all embeddings."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), 20)
