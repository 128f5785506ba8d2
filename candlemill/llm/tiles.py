"""Searching a table of vectors in tiles: one shard of its index against one group of queries per task.

Both sides are cut to a bounded number of rows and neither is broadcast, so both may grow without limit. Shards are
ranges of ``vec_id``; copies of one vector are therefore spread over the shards like any other rows.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.frames import with_total_before
from candlemill.operators.keys import spread_by_key
from candlemill.session import materialize

Arrays = dict[str, np.ndarray]
# Given a shard, the queries' ids and the queries' vectors: for each query, the ids and scores of its best rows.
Search = Callable[
    [Arrays, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


def finite_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of the rows where no part of either is null, NaN or infinite."""
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed.where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
    )


@dataclass(frozen=True)
class ShardedIndex:
    """A table in the shared folder with a row for each shard: its number, and its arrays in NumPy's ``.npz`` format."""

    table: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        index_of: Callable[[np.ndarray], Arrays],
        shard_rows: int,
    ) -> ShardedIndex:
        """A shard holds its ascending ``ids``, and what ``index_of`` makes of the matrix of their vectors."""

        def build_shard(rows: pa.Table) -> pa.Table:
            ids, matrix = _ids_and_matrix(rows)
            np.savez(packed := io.BytesIO(), ids=ids, **index_of(matrix))
            return pa.table(
                {
                    "shard": rows["shard"][:1],
                    "arrays": pa.array([packed.getvalue()], pa.binary()),
                }
            )

        rows, shards = _in_runs(vectors, shard_rows, "shard")
        table = (
            spread_by_key(rows, ["shard"])
            .groupBy("shard")
            .applyInArrow(build_shard, "shard int, arrays binary")
        )
        # A file for each shard, or a scan would hold thousands of these large rows at once.
        return cls(materialize(table, "index", maxRecordsPerFile="1"), shards)

    def search(
        self,
        queries: DataFrame,
        search: Search,
        k: int,
        query_rows: int,
        score_type: str,
    ) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best over all shards."""
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_tile(shard: pa.Table, group: pa.Table) -> pa.Table:
            query_ids, matrix = _ids_and_matrix(group)
            ids, scores = zip(
                *search(
                    dict(np.load(io.BytesIO(shard["arrays"][0].as_py()))),
                    query_ids,
                    matrix,
                )
            )
            owners = np.repeat(query_ids, [len(found) for found in ids])
            return pa.table(
                {
                    "query_id": owners,
                    "vec_id": np.concatenate(ids),
                    "score": np.concatenate(scores),
                }
            )

        asked, groups = _in_runs(queries, query_rows, "group")
        tile = ["shard", "group"]
        shard_copies = spread_by_key(
            _copied(self.table, "group", groups), tile
        ).groupBy(*tile)
        query_copies = spread_by_key(
            _copied(asked, "shard", self.shards), tile
        ).groupBy(*tile)
        found = shard_copies.cogroup(query_copies).applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_type}"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            F.col("rank") <= k
        )


def best_of(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, best first and ties to the smaller id."""
    if len(scores) > k:
        contends = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[contends], scores[contends]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Cut or fill up with zeros, which changes no inner product with vectors of that width."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _in_runs(vectors: DataFrame, run_rows: int, name: str) -> tuple[DataFrame, int]:
    """One row per ``vec_id``, in numbered runs of ``run_rows`` ascending ids; and how many runs there are."""
    distinct = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    numbered = with_total_before(distinct, [F.col("vec_id")], F.lit(1), "row")
    runs = numbered.select(
        "vec_id", "embedding", F.expr(f"row div {run_rows}").cast("int").alias(name)
    )
    return runs, math.ceil(numbered.count() / run_rows)


def _copied(rows: DataFrame, name: str, copies: int) -> DataFrame:
    return rows.withColumn(
        name, F.explode(F.slice(F.sequence(F.lit(0), F.lit(copies)), 1, copies))
    )


def _ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), max(1, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return rows["vec_id"].to_numpy(), matrix
