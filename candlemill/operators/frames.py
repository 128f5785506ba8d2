"""Helpers for validating, creating, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.errors import MissingColumnsError, NotEnoughDataError


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return df.withColumnsRenamed(
        {name: name.lower() for name in df.columns if name != name.lower()}
    )


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from the DataFrame."""
    existing_cols = set(df.columns)
    return [name for name in columns if name not in existing_cols]


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Fail fast with ``MissingColumnsError`` if a required column is missing."""
    if missing_cols := find_missing_columns(df, columns):
        raise MissingColumnsError(
            f"Missing columns in {dataset_name}: {', '.join(missing_cols)}"
        )


def require_non_empty(df: DataFrame, dataset_name: str) -> None:
    """Raise ``NotEnoughDataError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise NotEnoughDataError(f"There are no rows in {dataset_name}")


def create_literal_df(
    spark: SparkSession,
    column_types: Mapping[str, str],
    rows: Sequence[Mapping[str, object]],
) -> DataFrame:
    """Create a small DataFrame from ``rows``, with nulls for omitted values. Uses Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return create_literal_df(spark, column_types, [])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(dfs: Iterable[DataFrame], join_key: Sequence[str]) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. Each must have at most one row per join key."""
    union_df = union_all(dfs)
    aggs = [
        F.any_value(name, ignoreNulls=True).alias(name)
        for name in union_df.columns
        if name not in join_key
    ]
    return union_df.groupBy(*join_key).agg(*aggs)


def with_column_evaluated_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of downstream filters.

    Catalyst pushes a filter through a projection by inlining the expression into every predicate, which
    would parse the same text several times. Producing the column with a generator blocks this predicate pushdown.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )
