"""Jobs that build the clean price tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import CLEAN_DAILY, CLEAN_HOURLY, RAW_DAILY, RAW_HOURLY
from candlemill.operators.cleaning import clean_daily_bars, clean_hourly_bars
from candlemill.operators.frames import union_all
from candlemill.operators.profiles import summarize_cleaning
from candlemill.plans.derived import build_lineage_metadata
from candlemill.plans.modes import Mode, apply_output_mode, preview
from candlemill.session import run_in_parallel
from candlemill.workspace import Data, Workspace


def clean_daily(spark: SparkSession, data: Data, *, mode: Mode = "write") -> DataFrame:
    """Rebuild ``raw_daily_prices_clean``: drop bars with no close and default the adjusted close to the close."""
    workspace = Workspace.of(spark, data)
    lineage = build_lineage_metadata(workspace, CLEAN_DAILY)
    return apply_output_mode(
        workspace,
        CLEAN_DAILY,
        clean_daily_bars(workspace.read_as_delivered(RAW_DAILY)),
        mode,
        **lineage
    )


def clean_hourly(spark: SparkSession, data: Data, *, mode: Mode = "write") -> DataFrame:
    """Rebuild ``raw_hourly_prices_clean``: deduplicate to the first row per key, then drop bars with no close."""
    workspace = Workspace.of(spark, data)
    bars = clean_hourly_bars(workspace.read_as_delivered(RAW_HOURLY))
    return apply_output_mode(workspace, CLEAN_HOURLY, bars.drop("ingest_seq"), mode)


def clean_flow(spark: SparkSession, data: Data, *, mode: Mode = "write") -> DataFrame:
    """Clean both price tables and summarize each ticker's rows before and after cleaning.

    Preview mode skips cleaning and returns each ticker's latest raw rows instead.
    """
    workspace = Workspace.of(spark, data)
    jobs_by_grain = {
        "daily": (RAW_DAILY, clean_daily),
        "hourly": (RAW_HOURLY, clean_hourly),
    }

    def process_grain(grain: str) -> DataFrame:
        spec, clean_job = jobs_by_grain[grain]
        raw_bars = workspace.read(spec)
        if mode == "preview":
            report = preview(spec, raw_bars)
        else:
            report = summarize_cleaning(
                raw_bars, clean_job(spark, workspace, mode=mode), spec.time
            )
        return report.select(F.lit(grain).alias("grain"), "*")

    return union_all(run_in_parallel(spark, process_grain, jobs_by_grain))
