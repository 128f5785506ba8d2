"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

A tree halves its rows again and again at the median of a random direction. A search walks all trees of a shard
through one priority queue, always into the branch that the query is least far outside of, and then scores the rows of
the leaves it reached exactly. How many leaves a recall takes depends on the data, so every shard measures it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tiles import Arrays, ShardedIndex, best_of, finite_vectors, to_width


@dataclass(frozen=True)
class ForestSettings:
    """Every row is indexed. Only the number of leaves to visit comes from a sample: the least with which
    ``calibration_rows`` rows of a shard find the share ``target_recall`` of their true neighbours in it.
    """

    trees: int = 48
    leaf_rows: int = 128
    target_recall: float = 0.95
    calibration_rows: int = 100
    shard_rows: int = 16_384
    query_rows: int = 1024
    seed: int = 0


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """The ``k`` nearest found as ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product in double
    precision, with 0 for the components that a shorter vector lacks. A query never finds the row with its own id, and
    gets ``k`` rows whenever there are that many. Rows take no part if the vector is zero, or if the id, the vector or
    a component is null or not finite. A repeated id counts once, with the greatest of its vectors. Empty tables give
    no rows.
    """
    index = ShardedIndex.build(
        _usable(vectors),
        partial(build_forest, k=k, settings=settings),
        settings.shard_rows,
    )
    return index.search(
        _usable(queries), partial(search_forest, k=k), k, settings.query_rows, "double"
    )


def measure_recall(
    found: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20
) -> float | None:
    """The share of the queries' true ``k`` nearest, by brute force, that ``found`` holds. None if there are none."""
    index = ShardedIndex.build(
        _usable(vectors), lambda matrix: {"vectors": matrix}, ForestSettings.shard_rows
    )
    nearest = index.search(
        _usable(queries),
        partial(_search_all, k=k),
        k,
        ForestSettings.query_rows,
        "double",
    )
    marked = nearest.join(
        found.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return marked.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


def build_forest(matrix: np.ndarray, k: int, settings: ForestSettings) -> Arrays:
    """The forest over a shard's distinct ``vectors``, so that copies cannot crowd a leaf.

    The trees are complete and stored level by level: with ``t`` trees, the children of node ``n`` are ``2n + t`` and
    ``2n + t + 1``. The nodes beyond the last of ``normals`` and ``offsets`` are the rows of ``leaves``.
    """
    random = np.random.default_rng(settings.seed)
    vectors, vector_of = np.unique(matrix, axis=0, return_inverse=True)
    # Scaled into the unit ball, where the queries lie too.
    points = vectors / np.abs(vectors).max()
    points /= np.linalg.norm(points, axis=1).max()
    depth = max(0, math.ceil(math.log2(len(points) / settings.leaf_rows)))
    normals, offsets, leaves = zip(
        *(
            _grow_tree(points, depth, random)
            for _ in range(settings.trees if depth else 1)
        )
    )
    forest = {
        "vectors": vectors,
        "vector_of": vector_of.reshape(-1),
        "normals": np.concatenate(
            [points[:0], *(nodes for level in zip(*normals) for nodes in level)]
        ),
        "offsets": np.concatenate(
            [[], *(nodes for level in zip(*offsets) for nodes in level)]
        ),
        "leaves": np.concatenate(leaves),
    }
    sample = random.permutation(len(points))[: settings.calibration_rows]
    return forest | {
        "leaves_to_visit": _leaves_for_recall(
            forest, points, sample, k, settings.target_recall
        )
    }


def search_forest(
    forest: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and scores of the best rows in the leaves that it visits."""
    ids = forest["ids"]
    vectors = forest["vectors"]
    vector_of = forest["vector_of"]
    scores = np.zeros(len(vectors))
    for query_id, query in zip(query_ids, to_width(queries, vectors.shape[1])):
        is_candidate = candidates(forest, query, k + 1)
        scores[is_candidate] = _inner_products(vectors[is_candidate], query)
        rows = np.flatnonzero(is_candidate[vector_of] & (ids != query_id))
        yield best_of(ids[rows], scores[vector_of[rows]], k)


def candidates(forest: Arrays, query: np.ndarray, at_least: int) -> np.ndarray:
    """Marks the vectors in the leaves that a query visits."""
    is_candidate = np.zeros(len(forest["vectors"]), bool)
    leaves = _leaves_by_promise(forest, query)
    is_candidate[
        forest["leaves"][list(islice(leaves, int(forest["leaves_to_visit"])))]
    ] = True
    while np.count_nonzero(is_candidate) < min(at_least, len(is_candidate)):
        is_candidate[forest["leaves"][next(leaves)]] = True
    return is_candidate


def _usable(rows: DataFrame) -> DataFrame:
    return finite_vectors(rows).where(F.exists("embedding", lambda x: x != 0))


def _search_all(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors = shard["ids"], shard["vectors"]
    for query_id, query in zip(query_ids, to_width(queries, vectors.shape[1])):
        yield best_of(
            ids[ids != query_id], _inner_products(vectors, query)[ids != query_id], k
        )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Unlike a matrix product, this rounds a row alike wherever it stands, so copies in different shards tie."""
    return np.einsum("ij,j->i", vectors, query)


def _unit(vectors: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=-1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), tiny)


def _grow_tree(
    points: np.ndarray, depth: int, random: np.random.Generator
) -> tuple[list, list, np.ndarray]:
    """The normals and offsets of each level, and the rows of each leaf. A few rows are doubled so that all halve."""
    leaf_rows = math.ceil(len(points) / 2**depth)
    members = np.resize(
        random.permutation(len(points)).astype(np.int32), (1, leaf_rows * 2**depth)
    )
    normals, offsets = [], []
    for _ in range(depth):
        nodes = np.arange(len(members))
        half = members.shape[1] // 2
        # The line through two of a node's own rows follows the directions in which they spread.
        one = random.integers(2 * half, size=len(nodes))
        other = (one + random.integers(1, 2 * half, size=len(nodes))) % (2 * half)
        normal = _unit(points[members[nodes, one]] - points[members[nodes, other]])
        heights = (points[members] @ normal[:, :, None])[:, :, 0]
        order = np.argpartition(heights, half, axis=1)
        normals.append(normal)
        offsets.append(heights[nodes, order[:, half]])
        members = np.take_along_axis(members, order, axis=1).reshape(-1, half)
    return normals, offsets, members


def _leaves_by_promise(forest: Arrays, query: np.ndarray) -> Iterator[int]:
    """All leaves of all trees, by the summed squared distances to the splits that lie between them and the query."""
    margins = memoryview(forest["normals"] @ _unit(query) - forest["offsets"])
    splits = len(margins)
    trees = len(forest["leaves"]) - splits
    queue = [(0.0, root) for root in range(trees)]
    while queue:
        distance, node = heapq.heappop(queue)
        while node < splits:
            margin, children = margins[node], 2 * node + trees
            heapq.heappush(queue, (distance + margin * margin, children + (margin < 0)))
            node = children + (margin >= 0)
        yield node - splits


def _leaves_for_recall(
    forest: Arrays, points: np.ndarray, sample: np.ndarray, k: int, recall: float
) -> np.ndarray:
    """Search for the sampled rows side by side, a leaf at a time, until they have met enough of their neighbours."""
    rows = np.arange(len(points))
    is_missed = np.zeros((len(sample), len(points)), bool)
    for missed, row in zip(is_missed, sample):
        missed[
            best_of(np.delete(rows, row), np.delete(points @ points[row], row), k)[0]
        ] = True
    allowed_misses = (1 - recall) * np.count_nonzero(is_missed)
    searches = [_leaves_by_promise(forest, points[row]) for row in sample]
    visited = 0
    for visited, leaves in enumerate(zip(*searches), 1):
        np.put_along_axis(is_missed, forest["leaves"][list(leaves)], False, axis=1)
        if np.count_nonzero(is_missed) <= allowed_misses:
            break
    return np.array(visited)
