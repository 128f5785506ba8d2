"""Physical table layout: file format, partitioning and sort order."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import files
from candlemill.catalog import BUCKET, PERIOD, PRICE_COLUMNS, TableSpec
from candlemill.functions.times import TEXT_TIME_FORMAT, to_utc_date
from candlemill.settings import StorageSettings

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_OPTIONS = (
    {"header": "true", "escape": '"'} | _PRESERVE_WHITESPACE_OPTIONS | TEXT_TIME_FORMAT
)
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": TEXT_TIME_FORMAT | {"ignoreNullFields": "false"},
    "csv": _CSV_OPTIONS,
}
# With a nullValue that never occurs, an empty CSV field is still null but a quoted "" stays an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "json": TEXT_TIME_FORMAT,
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "enforceSchema": "false", "nullValue": "\0"},
}
_PERIOD_IN_PATH = re.compile(rf"/{PERIOD}=(\d{{4}}-\d\d-\d\d)")


@dataclass(frozen=True)
class Layout:
    """Reads and writes a table's data folders. Partitions are identified by path, such as ``/bucket=3``."""

    spark: SparkSession
    spec: TableSpec
    storage: StorageSettings

    @property
    def date_column(self) -> dict[str, Column]:
        """The UTC date column added to intraday files, since Parquet data skipping does not apply to timestamp_ntz."""
        return (
            {"date": to_utc_date(self.spec.time)}
            if self.spec.read_by_day and self.spec.time != "date"
            else {}
        )

    def save(self, df: DataFrame, folder: str) -> list[str]:
        """Write rows to a new folder and return the paths of the partitions written."""
        partition_cols = self.spec.partition_by
        if partition_cols:
            df = df.withColumns(self.date_column | self._partition_columns())
        if BUCKET in partition_cols:
            # Rebalance to avoid small files while still splitting a skewed ticker's partition across tasks.
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, self.spec.time or "ticker"
            )
        df.write.options(**self._write_options(df)).partitionBy(*partition_cols).save(
            folder, self.spec.format
        )
        paths = [""]
        for _ in partition_cols:
            entries = [
                (parent, name)
                for parent in paths
                for name in files.list_names(self.spark, folder + parent)
            ]
            paths = [f"{parent}/{name}" for parent, name in entries if "=" in name]
        return paths

    def load(self, base_path: str, folders: list[str], schema: str) -> DataFrame:
        """Read the given folders under ``base_path``. Partition columns follow the schema columns."""
        reader = self.spark.read.options(
            basePath=base_path, **_READ_OPTIONS[self.spec.format]
        )
        return reader.load(folders, self.spec.format, schema)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the rows' distinct partition paths. The result is bounded by the number of periods and buckets."""
        columns = self._partition_columns()
        segments = [
            F.format_string(f"/{name}=%s", value.cast("string"))
            for name, value in columns.items()
        ]
        return (
            {path for (path,) in df.select(F.concat(*segments)).distinct().collect()}
            if segments
            else {""}
        )

    def in_buckets_of(self, df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
        """Prune the bucket partitions that cannot contain any of the given tickers."""
        if tickers is None or BUCKET not in self.spec.partition_by:
            return df
        return df.where(
            F.array_contains(
                F.transform(F.lit(list(tickers)), self._bucket), F.col(BUCKET)
            )
        )

    def _write_options(self, df: DataFrame) -> dict[str, str]:
        options = _WRITE_OPTIONS[self.spec.format]
        if self.spec.format != "parquet":
            return options
        double_cols = {name for name, dtype in df.dtypes if dtype == "double"}
        return options | no_dictionary_encoding_options(
            double_cols - {*self.spec.types, *PRICE_COLUMNS}
        )

    def _partition_columns(self) -> dict[str, Column]:
        builders = {
            PERIOD: self._period_end,
            BUCKET: lambda: self._bucket(F.col("ticker")),
        }
        return {
            name: builders[name]() if name in builders else F.col(name)
            for name in self.spec.partition_by
        }

    def _period_end(self) -> Column:
        period_days = (
            self.storage.daily_period_days
            if self.spec.time == "date"
            else self.storage.intraday_period_days
        )
        utc_date = to_utc_date(self.spec.time)
        return F.date_add(
            utc_date, period_days - 1 - F.pmod(F.unix_date(utc_date), period_days)
        )

    def _bucket(self, ticker: Column) -> Column:
        return F.pmod(F.hash(ticker), self.storage.ticker_buckets)


def no_dictionary_encoding_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Parquet options disabling dictionary encoding, which is slow and saves little on high-cardinality values."""
    return {f"parquet.enable.dictionary#{name}": "false" for name in columns}


def ends_before(folder: str, cutoff_date: date | None) -> bool:
    """Return whether the period in the folder's path ends before the cutoff date."""
    period_match = _PERIOD_IN_PATH.search(folder)
    return bool(
        cutoff_date and period_match and period_match[1] < cutoff_date.isoformat()
    )
