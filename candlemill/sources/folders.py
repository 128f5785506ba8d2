"""Read text files from landing folders into the schemas of the corresponding raw file tables.

File metadata comes from Hive-style partition paths, as in ``ticker=BCDFG.NQ/interval=1d/17.csv``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.catalog import (
    METRIC_LINES,
    PREDICTION_FILES,
    QUOTE_FILES,
    RUN_DOCUMENTS,
)
from candlemill.functions.times import without_zone


def read_quote_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ticker=<ticker>/interval=<interval>/<number>.csv`` files, which are numbered in fetch order."""
    return _read_numbered_csv_files(
        spark, folder, "ticker string, interval string"
    ).select(QUOTE_FILES.columns)


def read_prediction_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``ticker=<ticker>/horizon=<horizon>/<number>.csv`` files."""
    return _read_numbered_csv_files(
        spark, folder, "ticker string, horizon string"
    ).select(PREDICTION_FILES.columns)


def read_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's ``metrics.json`` (its stages) and ``results.json`` in ``ticker=<ticker>/run_id=<id>``."""
    documents_df = _read_whole_files(
        spark, folder, "ticker string, run_id string", "{metrics,results}.json"
    )
    runs_df = documents_df.groupBy("run_id", "ticker").agg(
        F.max(F.when(F.col("file_name") == "metrics.json", F.col("body"))).alias(
            "stages_json"
        ),
        F.max(F.when(F.col("file_name") == "results.json", F.col("body"))).alias(
            "results_json"
        ),
    )
    return runs_df.select(RUN_DOCUMENTS.columns)


def read_metric_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of ``ticker=<ticker>/<metric>.jsonl``, adding a ``line_seq`` that increases within each file.

    Large files are read in splits. A split has no more lines than bytes, so its byte offset plus the
    row number within the split orders the whole file without a single task having to read all of it.
    """
    lines_df = spark.read.schema("line string, ticker string").text(
        folder, pathGlobFilter="*.jsonl"
    )
    indexed_df = lines_df.select(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    split_window = Window.partitionBy("file_path", "file_block_start").orderBy("place")
    line_seq = F.col("file_block_start") + F.row_number().over(split_window)
    return indexed_df.withColumn("line_seq", line_seq).select(METRIC_LINES.columns)


def _read_numbered_csv_files(
    spark: SparkSession, folder: str, partition_schema: str
) -> DataFrame:
    file_id = F.substring_index("file_name", ".", 1).try_cast("bigint")
    name_error = F.raise_error(
        F.concat(F.lit("A landed file must be named <number>.csv, not "), "file_name")
    )
    return _read_whole_files(spark, folder, partition_schema, "*.csv").withColumn(
        "file_id", F.coalesce(file_id, name_error)
    )


def _read_whole_files(
    spark: SparkSession, folder: str, partition_schema: str, pattern: str
) -> DataFrame:
    files_df = spark.read.schema(f"body string, {partition_schema}").text(
        folder, wholetext=True, pathGlobFilter=pattern
    )
    written_at = without_zone(F.col("_metadata.file_modification_time"))
    return files_df.select("*", "_metadata.file_name", written_at.alias("written_at"))
