"""Parse and serialize the two JSON documents of a refresh run: its stages and, on success, its result."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.documents import (
    allow_duplicate_keys,
    json_integer,
    json_number,
    parse_document,
)
from candlemill.functions.times import (
    TEXT_TIME_FORMAT,
    parse_iso_time,
    timestamp_literal,
)
from candlemill.operators.frames import with_column_evaluated_once
from candlemill.operators.keys import latest_n_per_group

STAGES_SCHEMA = """array<struct<
    timestamp: string, stage: string, status: string,
    rows_processed: variant, duration_seconds: variant, error_message: string
>>"""
RESULT_SCHEMA = (
    "struct<timestamp: string, status: string, total_duration_seconds: variant>"
)


def parse_stage_rows(documents_df: DataFrame) -> DataFrame:
    """Return one typed row per stage for each run with a valid stages document."""
    allow_duplicate_keys(documents_df.sparkSession)
    parsed_df = with_column_evaluated_once(
        documents_df, "stages", parse_document(F.col("stages_json"), STAGES_SCHEMA)
    )
    return parsed_df.select(
        "ticker", "run_id", F.posexplode("stages").alias("index", "entry")
    ).select(
        "ticker",
        "run_id",
        (F.col("index") + 1).alias("stage_no"),
        parse_iso_time(F.col("entry.timestamp")).alias("ts"),
        "entry.stage",
        "entry.status",
        json_integer(F.col("entry.rows_processed")).alias("rows_processed"),
        json_number(F.col("entry.duration_seconds")).alias("duration_seconds"),
        "entry.error_message",
    )


def get_latest_runs(documents_df: DataFrame, count: int) -> DataFrame:
    """Return each ticker's latest runs, parsing only their documents. Runs without a result have status 'unknown'."""
    allow_duplicate_keys(documents_df.sparkSession)
    latest_df = latest_n_per_group(documents_df, ["ticker"], ["run_id"], count)
    n_stages = F.array_size(parse_document(F.col("stages_json"), STAGES_SCHEMA))
    return with_column_evaluated_once(
        latest_df, "result", parse_document(F.col("results_json"), RESULT_SCHEMA)
    ).select(
        "ticker",
        "run_id",
        "recency",
        F.coalesce("result.status", F.lit("unknown")).alias("status"),
        F.coalesce(
            json_number(F.col("result.total_duration_seconds")), F.lit(0.0)
        ).alias("duration_seconds"),
        F.coalesce(n_stages, F.lit(0)).alias("n_stages"),
        parse_iso_time(F.col("result.timestamp")).alias("started_at"),
    )


def to_run_documents(stages_df: DataFrame, started_at: datetime) -> DataFrame:
    """Serialize each run's few stages to JSON, plus a result if all succeeded. The inverse of ``parse_stage_rows``."""
    entry = F.struct(
        F.col("ts").alias("timestamp"),
        "stage",
        "status",
        "rows_processed",
        "duration_seconds",
        "error_message",
    )
    sorted_stages = F.sort_array(
        F.collect_list(F.struct("stage_no", entry.alias("entry")))
    )["entry"]
    result = F.struct(
        "run_id",
        "ticker",
        timestamp_literal(started_at).alias("timestamp"),
        F.map_from_arrays(
            sorted_stages["stage"], sorted_stages["rows_processed"]
        ).alias("stages"),
        F.sum("duration_seconds").alias("total_duration_seconds"),
        F.lit("success").alias("status"),
    )
    return stages_df.groupBy("run_id", "ticker").agg(
        F.to_json(sorted_stages, TEXT_TIME_FORMAT).alias("stages_json"),
        F.when(
            F.bool_and(F.col("status") == "success"),
            F.to_json(result, TEXT_TIME_FORMAT),
        ).alias("results_json"),
    )
