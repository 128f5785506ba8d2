"""Parse downloaded quote files: CSV text whose columns vary in order, case and number between files.

The first field of each line is its timestamp. Lines without a valid timestamp are dropped, which filters out
both extra header lines and error pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import DAILY_INTERVAL, PRICE_COLUMNS
from candlemill.functions.delimited import (
    split_fields,
    parse_header,
    index_of,
    split_lines,
)
from candlemill.functions.numbers import parse_number, whole
from candlemill.functions.times import parse_bar_time, parse_written_day
from candlemill.operators.frames import with_column_evaluated_once
from candlemill.sources.landed import REQUIRED_VALUE_COLUMNS


def parse_quote_files(files_df: DataFrame) -> DataFrame:
    """Return one typed row per bar line. Intraday files missing required columns are skipped; daily files are kept."""
    header = F.col("names")
    column_indexes = {name: index_of(header, name) for name in REQUIRED_VALUE_COLUMNS}
    column_indexes["adj_close"] = F.coalesce(
        index_of(header, "adj close"), column_indexes["close"]
    )
    valid_df = with_column_evaluated_once(
        files_df, "names", _value_column_names()
    ).where(_is_daily() | (_missing_value_columns(header) == ""))
    index_struct = F.struct(
        *[(index + 1).alias(name) for name, index in column_indexes.items()]
    )
    lines_df = with_column_evaluated_once(valid_df, "place", index_struct).select(
        "file_id",
        "ticker",
        "interval",
        "place",
        F.posexplode(split_lines(F.col("body"))).alias("index", "line"),
    )

    time_text = _time_field(F.col("line"))
    ts = F.when(
        _is_daily(), parse_written_day(time_text).cast("timestamp_ntz")
    ).otherwise(parse_bar_time(time_text))
    bars_df = with_column_evaluated_once(
        lines_df.where(F.col("index") > 0), "ts", ts
    ).where(F.col("ts").isNotNull())
    raw_values = {
        name: F.get("fields", F.col("place")[name]) for name in column_indexes
    }
    return bars_df.withColumn("fields", split_fields(F.col("line"))).select(
        "file_id",
        (F.col("index") + 1).alias("line_no"),
        "ticker",
        "interval",
        "ts",
        *[parse_number(raw_values[name]).alias(name) for name in PRICE_COLUMNS],
        whole(parse_number(raw_values["volume"])).alias("volume"),
    )


def audit_quote_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its bar line count, missing columns and load status."""
    bar_count = F.coalesce(
        F.array_size(F.filter(split_lines(F.col("body")), _is_bar_line)), F.lit(0)
    )
    audit_df = files_df.withColumn("bar_lines", bar_count.cast("bigint")).withColumn(
        "names", _value_column_names()
    )
    audit_df = audit_df.withColumn(
        "missing_columns",
        F.when(F.col("bar_lines") > 0, _missing_value_columns(F.col("names"))),
    )
    status = (
        F.when(F.col("body").isNull(), "failed")
        .when(F.col("bar_lines") == 0, "empty")
        .when(F.col("missing_columns") == "", "ok")
        .when(_is_daily(), "warning")
        .otherwise("rejected")
    )
    return audit_df.select(
        "file_id",
        "ticker",
        "interval",
        status.alias("status"),
        "missing_columns",
        "bar_lines",
    )


def _is_daily() -> Column:
    return F.col("interval") == DAILY_INTERVAL


def _time_field(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def _is_bar_line(line: Column, index: Column) -> Column:
    return (index > 0) & parse_written_day(_time_field(line)).isNotNull()


def _value_column_names() -> Column:
    value_names = F.filter(parse_header(F.col("body")), lambda _, index: index > 0)
    return F.transform(value_names, lambda name: F.lower(name))


def _missing_value_columns(header: Column) -> Column:
    return F.concat_ws(
        ",",
        *[
            F.when(~F.array_contains(header, name), name)
            for name in REQUIRED_VALUE_COLUMNS
        ],
    )
