"""Exact top-k search by integer inner product, with two cover trees.

A cover tree nests balls: the children of a ball have centres that are apart from each
other and together cover its points. One tree is built over each shard of the data
and one over each block of queries. The search goes down both at once. For a pair of
balls the centres' product and the covering radii bound every product between their
points; a pair whose bound is below the worst kth score in the query ball is dropped.

Components are scaled and rounded down to integers, so scores are exact and ties are real.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.llm.vectors import same_width, search_shards, usable_vectors

SHARD_ROWS = 8192
SCALE = 1024
_LEAF = 64
_SHRINK = 0.7
_EXACT = float(1 << 53)


@dataclass
class CoverTree:
    """Points in tree order, and per ball: centre, radius, range of points and range of children."""

    keys: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    spans: np.ndarray
    children: list[np.ndarray]


def build_tree(keys: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A cover tree whose balls shrink by a fixed factor per level, down to small leaves."""
    points = vectors.astype(np.float64)
    order = np.argsort(keys, kind="stable")
    centres, radii, spans, children = [], [], [], []
    waiting = [(0, len(order), None)]
    while waiting:
        begin, end, parent = waiting.pop()
        own = order[begin:end]
        centre = points[own[0]]
        gaps = np.sqrt(((points[own] - centre) ** 2).sum(1))
        ball, radius = len(centres), float(gaps.max())
        centres.append(own[0])
        radii.append(radius)
        spans.append((begin, end))
        children.append([])
        if parent is not None:
            children[parent].append(ball)
        if len(own) <= _LEAF or radius == 0:
            continue
        # Each point not yet covered becomes a centre and covers what is near it.
        groups, rest = [], own
        while len(rest):
            if groups:
                gaps = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(1))
            near = gaps <= radius * _SHRINK
            groups.append(rest[near])
            rest = rest[~near]
        # Balls of a few points are searched together.
        large = [g for g in groups if len(g) > _LEAF // 4]
        small = [g for g in groups if len(g) <= _LEAF // 4]
        if small:
            small = np.concatenate(small)
            large += np.array_split(small, -(-len(small) // _LEAF))
        if len(large) == 1:
            large = np.array_split(large[0], 2)
        order[begin:end] = np.concatenate(large)
        cuts = begin + np.concatenate(([0], np.cumsum([len(g) for g in large])))
        waiting += [(int(i), int(j), ball) for i, j in zip(cuts[:-1], cuts[1:])]
    return CoverTree(
        keys[order], vectors[order], points[np.array(centres, int)], np.array(radii), np.array(spans).reshape(-1, 2),
        [np.array(c, int) for c in children],
    )


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where every sum fits, else in integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_tree(tree: CoverTree, keys: np.ndarray, queries: np.ndarray, k: int):
    """Places of the queries, keys and scores of each query's ``k`` best rows, ties to smaller keys."""
    place = np.argsort(keys, kind="stable")
    asked = build_tree(place, queries[place])
    tree_points, asked_points = same_width(tree.points, asked.points)
    centres, asked_centres = same_width(tree.centres, asked.centres)
    lengths = np.linalg.norm(centres, axis=1)
    lowest = np.iinfo(np.int64).min + 1
    best = np.full((len(keys), k), lowest)
    best_keys = np.full((len(keys), k), np.iinfo(np.int64).max)

    def bounds(ball: int, others: np.ndarray) -> np.ndarray:
        radius, length = asked.radii[ball], np.linalg.norm(asked_centres[ball])
        top = centres[others] @ asked_centres[ball] + radius * lengths[others]
        # One more covers the rounding of the doubles.
        return top + tree.radii[others] * (length + radius) + 1

    waiting = [(0, np.zeros(1, int))]
    while waiting:
        ball, others = waiting.pop()
        begin, end = asked.spans[ball]
        if len(asked.children[ball]):
            worst = best[begin:end, -1].min()
            others = others[bounds(ball, others) >= worst]
            finer = [tree.children[o] if len(tree.children[o]) else [o] for o in others]
            others = np.concatenate(finer).astype(int) if finer else others
            waiting += [(int(child), others) for child in asked.children[ball]]
            continue
        while len(others):
            top = bounds(ball, others)
            others = others[np.argsort(-top, kind="stable")]
            others = others[np.sort(top)[::-1] >= best[begin:end, -1].min()]
            if not len(others):
                break
            inner = np.array([len(tree.children[o]) > 0 for o in others])
            if inner.any():
                others = np.concatenate([tree.children[o] if i else [o] for o, i in zip(others, inner)]).astype(int)
                continue
            near, others = others[:16], others[16:]
            rows = np.concatenate([np.arange(*tree.spans[o]) for o in near])
            scores = _products(asked_points[begin:end], tree_points[rows])
            ids = np.broadcast_to(tree.keys[rows], scores.shape)
            scores = np.where(ids == keys[asked.keys[begin:end]][:, None], lowest, scores)
            every = np.concatenate((best[begin:end], scores), 1)
            names = np.concatenate((best_keys[begin:end], ids), 1)
            first = np.lexsort((names, -every), axis=1)[:, :k]
            best[begin:end] = np.take_along_axis(every, first, 1)
            best_keys[begin:end] = np.take_along_axis(names, first, 1)
    full = best > lowest
    return np.repeat(asked.keys, full.sum(1)), best_keys[full], best[full]


def exact_top(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query, itself excepted.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null or hold null or
    non-finite components take no part; shorter ones count as ending in zeros. Rows
    that repeat a key are separate candidates, but none of a query's own key.
    """
    sides = [usable_vectors(side, lambda x: F.floor(x * scale)) for side in (rows, queries)]
    return search_shards(*sides, k, SHARD_ROWS, build_tree, search_tree, "bigint")


def exact_top_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best rows of every hundredth embedding among all embeddings."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return exact_top(rows, rows.filter("vec_id % 100 = 0"), 10)
