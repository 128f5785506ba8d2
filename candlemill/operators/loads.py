"""Audit reports for data loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import HOURLY_KEY
from candlemill.errors import InvalidOptionError
from candlemill.functions.times import to_utc_date
from candlemill.operators.frames import full_outer_join_all


@dataclass(frozen=True)
class DateChunks:
    """A date range split into consecutive chunks of ``days`` days, numbered from 1; the last may be shorter."""

    first_day: date
    last_day: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise InvalidOptionError("A chunk must be at least one day long")

    @property
    def count(self) -> int:
        return (self.last_day - self.first_day).days // self.days + 1

    def number_of(self, time_col: str) -> Column:
        return (
            F.floor(
                F.datediff(to_utc_date(time_col), F.lit(self.first_day)) / self.days
            )
            + 1
        ).cast("int")

    def start_of(self, chunk_no: Column) -> Column:
        return F.date_add(F.lit(self.first_day), (chunk_no - 1) * self.days)

    def end_of(self, chunk_no: Column) -> Column:
        return F.least(
            F.date_add(self.start_of(chunk_no), self.days - 1), F.lit(self.last_day)
        )


def build_load_report(fetched: DataFrame, inserted: DataFrame) -> DataFrame:
    """Report attempted, inserted and ignored row counts and the latest inserted timestamp per ticker and interval."""
    series_key = ["ticker", "interval"]
    attempts = fetched.groupBy(series_key).agg(F.count("*").alias("attempted"))
    inserts = inserted.groupBy(series_key).agg(
        F.count("*").alias("inserted"), F.max("ts").alias("newest_ts")
    )
    ignored = (F.col("attempted") - F.col("inserted")).alias("ignored")
    counts = full_outer_join_all([attempts, inserts], series_key).fillna(0)
    return counts.select(*series_key, "attempted", "inserted", ignored, "newest_ts")


def build_chunk_report(
    fetched: DataFrame,
    new_rows: DataFrame,
    chunks: DateChunks,
    failed_chunks: Sequence[int],
) -> DataFrame:
    """Report row counts and a ``status`` of 'empty', 'loaded' or 'failed' for every chunk of each fetched ticker."""
    chunk_no = F.col("chunk_no")
    has_failed = chunk_no.isin(list(failed_chunks))

    def count_per_chunk(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("ticker", chunks.number_of("ts").alias("chunk_no")).agg(
            F.count("*").alias(count_col)
        )

    counts = full_outer_join_all(
        [count_per_chunk(fetched, "attempted"), count_per_chunk(new_rows, "inserted")],
        ["ticker", "chunk_no"],
    )
    counts_by_chunk = F.map_from_entries(
        F.collect_list(F.struct(chunk_no, F.struct("attempted", "inserted")))
    )
    ticker_counts = counts.groupBy("ticker").agg(counts_by_chunk.alias("counts"))
    chunk_counts = F.try_element_at("counts", chunk_no)
    return ticker_counts.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(1), F.lit(chunks.count)))
    ).select(
        "ticker",
        "chunk_no",
        chunks.start_of(chunk_no).alias("chunk_start"),
        chunks.end_of(chunk_no).alias("chunk_end"),
        F.coalesce(chunk_counts["attempted"], F.lit(0)).alias("attempted"),
        F.coalesce(F.when(~has_failed, chunk_counts["inserted"]), F.lit(0)).alias(
            "inserted"
        ),
        F.when(chunk_counts.isNull(), "empty")
        .when(has_failed, "failed")
        .otherwise("loaded")
        .alias("status"),
    )


def build_append_report(existing: DataFrame, appended: DataFrame) -> DataFrame:
    """Count intraday rows and duplicate keys per ticker before and after an append, in one pass over the keys."""
    all_keys = existing.select(*HOURLY_KEY, F.lit(True).alias("is_old")).union(
        appended.select(*HOURLY_KEY, F.lit(False))
    )
    key_counts = all_keys.groupBy(*HOURLY_KEY).agg(
        F.count_if("is_old").alias("before"), F.count("*").alias("after")
    )
    return key_counts.groupBy("ticker").agg(
        F.sum("before").alias("rows_before"),
        (F.sum("after") - F.sum("before")).alias("rows_appended"),
        F.sum("after").alias("rows_after"),
        F.count_if(F.col("before") > 1).alias("repeated_keys_before"),
        F.count_if(F.col("after") > 1).alias("repeated_keys_after"),
    )
