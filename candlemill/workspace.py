"""The context passed to every job: table locations, run time, ticker filter and settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import TableSpec
from candlemill.functions.times import as_utc, utc_now
from candlemill.models.store import ModelStore
from candlemill.session import new_scratch_path
from candlemill.settings import Settings
from candlemill.sources.table import Table

SNAPSHOT_TIME_SETTING = "spark.candlemill.snapshotTime"
DEFAULT_SNAPSHOT_TIME = "2026-03-20T22:00:00"


@dataclass(frozen=True)
class Workspace:
    """A writable warehouse folder layered over an optional read-only ``source`` folder.

    ``source`` holds tables as ``<name>.parquet``; they are read in place, never copied or modified.
    Jobs use ``run_time`` as the current time. If ``tickers`` is set, they read and replace only those tickers' rows.
    """

    spark: SparkSession
    warehouse: str
    source: str | None = None
    run_time: datetime = field(default_factory=utc_now)
    tickers: Sequence[str] | None = None
    settings: Settings = Settings()
    is_trial: bool = False

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Workspace:
        """Resolve a job's ``data`` argument to a workspace.

        A folder path is treated as a snapshot, and the job runs as a repeatable trial: it writes to a new
        scratch warehouse, trains any models it needs, and uses the snapshot time as its run time.
        """
        if isinstance(data, Workspace):
            return data
        snapshot_time = datetime.fromisoformat(
            spark.conf.get(SNAPSHOT_TIME_SETTING, DEFAULT_SNAPSHOT_TIME)
        )
        return cls(
            spark,
            new_scratch_path(spark, "trial"),
            str(data),
            snapshot_time,
            is_trial=True,
        )

    @property
    def today(self) -> date:
        return as_utc(self.run_time).date()

    @property
    def run_id(self) -> str:
        return f"{as_utc(self.run_time):%Y%m%d_%H%M%S}"

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.warehouse}/models")

    def days_ago(self, days: int) -> date:
        return self.today - timedelta(days=days)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, without the ticker filter."""
        source = f"{self.source}/{spec.name}.parquet" if self.source else None
        return Table(
            self.spark,
            spec,
            f"{self.warehouse}/{spec.name}",
            source,
            self.settings.storage,
        )

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this workspace's tickers, or return it unchanged if it has no ``ticker`` column."""
        if self.tickers is None or "ticker" not in df.columns:
            return df
        return df.where(F.col("ticker").isin(list(self.tickers)))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's in-scope rows with the declared schema."""
        return self.table(spec).read(self.tickers)

    def read_dated(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        """Read a price table's in-scope rows from ``since`` onward, with a ``date`` column for file pruning."""
        return self.table(spec).read_dated(since, self.tickers)

    def read_as_delivered(self, spec: TableSpec) -> DataFrame:
        """Read a table's in-scope rows with the delivered schema, so that jobs can detect missing columns."""
        return self.table(spec).read_as_delivered(self.tickers)

    def replace(self, spec: TableSpec, df: DataFrame, **metadata) -> DataFrame:
        """Overwrite a table's in-scope rows and return the written rows."""
        return self.table(spec).replace(df, self.tickers, **metadata)

    def record(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Append ``df`` to a report table with the current ``run_id`` and return the written rows."""
        return self.table(spec).append(
            df.withColumn("run_id", F.lit(self.run_id)).select(spec.columns)
        )


Data = Workspace | str
