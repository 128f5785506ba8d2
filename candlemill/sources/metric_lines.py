"""Parse JSON Lines metric files with one measurement per line, skipping truncated or malformed lines."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.documents import (
    allow_duplicate_keys,
    json_number,
    json_string,
    parse_document,
)
from candlemill.functions.numbers import composite_sort_key
from candlemill.functions.times import as_utc, parse_iso_time, timestamp_literal
from candlemill.operators.frames import with_column_evaluated_once

LINE_SCHEMA = "struct<timestamp: string, name: variant, value: variant, tags: map<string, string>>"
_TIMESTAMP_PREFIX = '{"timestamp": "'
_FOLDER_NAME_LENGTH = 48


def metric_points(lines_df: DataFrame) -> DataFrame:
    """Parse the lines that are JSON objects with an ISO timestamp, a string name and a finite numeric value.

    ``lines_df`` may be a streaming DataFrame.
    """
    allow_duplicate_keys(lines_df.sparkSession)
    document = F.col("document")
    point = F.struct(
        json_string(document["name"]).alias("name"),
        parse_iso_time(document["timestamp"]).alias("ts"),
        json_number(document["value"]).alias("value"),
    )
    parsed_df = with_column_evaluated_once(
        lines_df, "document", parse_document(F.col("line"), LINE_SCHEMA)
    )
    tags = F.coalesce(document["tags"], F.create_map().cast("map<string, string>"))
    points_df = with_column_evaluated_once(parsed_df, "point", point).select(
        "line_seq", "ticker", "point.*", tags.alias("tags")
    )
    return points_df.dropna(subset=["name", "ts", "value"])


def parse_metric_points_after(lines_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Parse the metric points with a timestamp after the cutoff.

    Parsing is expensive, and most lines start with their timestamp. A string comparison drops lines whose
    prefix shows a date that is too early under any UTC offset; all other lines are parsed.
    """
    min_date = as_utc(cutoff).date() - timedelta(days=1)
    is_before_min_date = F.col("line").between(
        f"{_TIMESTAMP_PREFIX}0", f"{_TIMESTAMP_PREFIX}{min_date}"
    )
    return metric_points(lines_df.where(~is_before_min_date)).where(
        F.col("ts") > timestamp_literal(cutoff)
    )


def to_store_rows(points_df: DataFrame, append_no: int) -> DataFrame:
    """Convert points to the metric store schema, adding the append number and the ``metric`` partition column."""
    store_df = points_df.withColumns(
        {"append_no": F.lit(append_no), "metric": _metric_folder_name(F.col("name"))}
    )
    return store_df.withColumnRenamed("ts", "timestamp")


def read_stored_points_after(
    store_df: DataFrame, cutoff: datetime, name: str | None = None
) -> DataFrame:
    """Return the stored points after the cutoff, with ``append_order``. Passing ``name`` reads only its partition."""
    if name is not None:
        store_df = store_df.where(F.col("metric") == _metric_folder_name(F.lit(name)))
    append_order = composite_sort_key(F.col("append_no"), F.col("line_seq")).alias(
        "append_order"
    )
    points_df = store_df.select(
        append_order, "ticker", "name", F.col("timestamp").alias("ts"), "value", "tags"
    )
    return points_df.where(F.col("ts") > timestamp_literal(cutoff))


def _metric_folder_name(name: Column) -> Column:
    """Sanitize the name and append its hash, so names differing in case or accents stay distinct on any file system."""
    sanitized_name = F.substring(
        F.regexp_replace(name, "[^A-Za-z0-9]", "_"), 1, _FOLDER_NAME_LENGTH
    )
    return F.format_string("%s_x%s", sanitized_name, F.hex(F.xxhash64(name)))
