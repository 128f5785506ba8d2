"""Parse exported prediction files: CSV text with the columns date, pred and actual, in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.delimited import (
    split_fields,
    parse_header,
    index_of,
    split_lines,
)
from candlemill.functions.numbers import parse_number
from candlemill.functions.times import parse_day
from candlemill.operators.frames import with_column_evaluated_once
from candlemill.operators.keys import latest_n_per_group

_PARSERS = {"date": parse_day, "pred": parse_number, "actual": parse_number}


def parse_prediction_files(files_df: DataFrame) -> DataFrame:
    """Return one typed row per non-empty data line of each valid file. Unparseable fields are null."""
    header = F.col("names")
    valid_df = with_column_evaluated_once(
        files_df, "names", parse_header(F.col("body"))
    ).where(_has_all_columns(header))
    index_struct = F.struct(*[index_of(header, name).alias(name) for name in _PARSERS])
    lines_df = with_column_evaluated_once(valid_df, "place", index_struct).select(
        "file_id",
        "ticker",
        "horizon",
        "place",
        F.posexplode(split_lines(F.col("body"))).alias("index", "line"),
    )
    fields_df = lines_df.where((F.col("index") > 0) & (F.col("line") != "")).withColumn(
        "fields", split_fields(F.col("line"))
    )
    values = [
        parse(F.trim(F.get("fields", F.col("place")[name]))).alias(name)
        for name, parse in _PARSERS.items()
    ]
    return fields_df.select(
        "file_id", (F.col("index") + 1).alias("line_no"), "ticker", "horizon", *values
    )


def get_latest_prediction_files(files_df: DataFrame) -> DataFrame:
    """Return the most recently written valid file for each ticker and horizon."""
    valid_df = files_df.where(_has_all_columns(parse_header(F.col("body"))))
    return latest_n_per_group(
        valid_df, ["ticker", "horizon"], ["written_at", "file_id"], 1
    ).drop("recency")


def find_unusable_prediction_files(files_df: DataFrame) -> DataFrame:
    """Return the files that cannot be parsed, with ``status`` 'missing' or 'malformed'."""
    is_malformed = ~_has_all_columns(parse_header(F.col("body")))
    status = F.when(F.col("body").isNull(), "missing").when(is_malformed, "malformed")
    return files_df.select("file_id", "ticker", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def _has_all_columns(header: Column) -> Column:
    return F.array_size(F.array_except(F.lit(list(_PARSERS)), header)) == 0
