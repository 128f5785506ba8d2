"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

A vector's components are its *terms*. Rows with neighbouring ids form a block, which knows the extremes of each term.
Their sum under a query bounds every score in the block. Blocks are scored in falling order of that bound, until it is
below the k-th score found. The more alike neighbouring rows are, or the sparser the vectors, the more is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.tiles import Arrays, ShardedIndex, best_of, finite_vectors, to_width

BLOCK_ROWS = 16
# A block's bound is at most sqrt(BLOCK_ROWS) times this, so all sums fit 64 bits.
MAX_SQUARED_LENGTH = 2.0**60
_MAX_BLOCKS_AT_ONCE = 64


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 16_384,
    query_rows: int = 1024,
) -> DataFrame:
    """Each query's ``k`` highest scores as ``query_id``, ``rank``, ``vec_id``, ``score``; ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` counts as
    ``floor(scale * x)``, and as 0 where a vector is shorter than another. A query never finds the row with its own id.
    Rows take no part if the id, the vector or a component is null or not finite, or if the vector is so long that a
    score could overflow. A repeated id counts once, with the greatest of its vectors. Empty tables give no rows.
    """
    index = ShardedIndex.build(quantized(vectors, scale), block_index, shard_rows)
    return index.search(
        quantized(queries, scale), partial(_search_shard, k=k), k, query_rows, "long"
    )


def quantized(rows: DataFrame, scale: int) -> DataFrame:
    """The usable vectors, with integer components."""
    squared_length = F.aggregate(
        "embedding", F.lit(0.0), lambda total, x: total + (scale * x) * (scale * x)
    )
    usable = finite_vectors(rows).where(squared_length < MAX_SQUARED_LENGTH)
    return usable.withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(scale * x))
    )


def block_index(matrix: np.ndarray) -> Arrays:
    """The ``forward`` index (block, row, term), and the ``highest`` and ``lowest`` value of each term in each block."""
    filled = np.pad(matrix, ((0, -len(matrix) % BLOCK_ROWS), (0, 0)), mode="edge")
    forward = filled.reshape(-1, BLOCK_ROWS, matrix.shape[1])
    return {
        "forward": forward,
        "highest": forward.max(axis=1),
        "lowest": forward.min(axis=1),
    }


def search_blocks(
    shard: Arrays, query_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """The ids and scores of a shard's ``k`` best rows, and how many blocks were scored to find them."""
    ids = shard["ids"]
    # Under a negative weight, a term gives the most with its lowest value.
    bounds = shard["highest"] @ np.maximum(query, 0) + shard["lowest"] @ np.minimum(
        query, 0
    )
    order = np.argsort(-bounds, kind="stable")
    best_ids = ids[:0]
    best_scores = bounds[:0]
    scored = 0
    while True:
        # Steps grow as the k-th score settles, since one NumPy call per block would cost more than it skips.
        blocks = order[scored : scored + min(scored + 1, _MAX_BLOCKS_AT_ONCE)]
        if len(best_ids) == k:
            wins_tie = (bounds[blocks] == best_scores[-1]) & (
                ids[blocks * BLOCK_ROWS] < best_ids[-1]
            )
            blocks = blocks[(bounds[blocks] > best_scores[-1]) | wins_tie]
        if not len(blocks):
            return best_ids, best_scores, scored
        scored += len(blocks)
        rows = blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
        row_ids = ids.take(rows, mode="clip")
        scores = shard["forward"][blocks] @ query
        counts = (rows < len(ids)) & (row_ids != query_id)
        best_ids, best_scores = best_of(
            np.append(best_ids, row_ids[counts]),
            np.append(best_scores, scores[counts]),
            k,
        )


def _search_shard(
    shard: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query_id, query in zip(query_ids, to_width(queries, shard["highest"].shape[1])):
        yield search_blocks(shard, query_id, query, k)[:2]
