"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.frames import as_lookup_table, materialize_compacted


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    The number of iterations is logarithmic in the component size. Neighbours are aggregated rather than collected
    into lists, so there is no limit on node degree. Each step is materialized to the shared directory.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).where("high > low")
    while True:
        neighbours = materialize_compacted(_min_max_neighbours(edges), "neighbours")
        # Converged once the graph is a star forest: a node with a smaller neighbour has no other neighbours.
        if neighbours.where(
            (F.col("least") < F.col("node")) & (F.col("least") < F.col("greatest"))
        ).isEmpty():
            return neighbours.select(
                "node", F.least("node", "least").alias("component")
            )
        edges = materialize_compacted(
            _small_star(_large_star(edges, neighbours)), "edges"
        )


def _min_max_neighbours(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
    )


def _large_star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_nodes = neighbours.select(
        F.col("node").alias("low"), F.least("node", "least").alias("smallest")
    )
    return edges.join(as_lookup_table(min_nodes), "low").select(
        "high", F.col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = materialize_compacted(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), "smallest"
    )
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(as_lookup_table(min_nodes), "high")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()
