"""File-based tables with atomic writes.

Spark's overwrite mode deletes before it writes, so a failed write loses the table, and a job cannot overwrite a table
that it reads. Here each write goes to a new folder and is committed once a new manifest ``_<n>.json`` lists it. Reads
scan the listed folders. Files are never deleted or modified in place. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import files
from candlemill.catalog import TableSpec
from candlemill.errors import MissingTableError
from candlemill.operators.frames import (
    create_empty_df,
    lower_case_columns,
    require_columns,
    union_all,
)
from candlemill.session import materialize
from candlemill.settings import StorageSettings
from candlemill.sources.layout import Layout, ends_before

MAX_TRACKED_BATCHES = 64


@dataclass
class Manifest:
    """A table snapshot. ``notes`` holds writer metadata that is committed together with the rows."""

    number: int = 0
    last_replaced: int = 0
    has_source: bool = True
    folders: list[str] = field(default_factory=list)
    types: dict[str, str] = field(default_factory=dict)
    storage: dict[str, int] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. It includes the read-only Parquet at ``source`` until the first replace or upsert."""

    spark: SparkSession
    spec: TableSpec
    path: str
    source: str | None = None
    storage: StorageSettings = StorageSettings()

    def manifest(self) -> Manifest:
        if number := files.find_last_file_number(
            self.spark, lambda number: f"{self.path}/_{number}.json"
        ):
            return Manifest(
                **json.loads(files.read_text(self.spark, f"{self.path}/_{number}.json"))
            )
        return Manifest(types=self.spec.types, storage=asdict(self.storage))

    def exists(self) -> bool:
        manifest = self.manifest()
        return bool(manifest.number) or self._reads_source(manifest)

    def has_batch(self, batch: str) -> bool:
        """Return whether this batch ID is among the recently committed batches."""
        return batch in self.manifest().batches

    def version(self) -> list:
        """Return a version token that changes whenever the warehouse or source data may have changed."""
        manifest = self.manifest()
        return [
            manifest.number,
            (
                files.fingerprint(self.spark, self.source)
                if self._reads_source(manifest)
                else None
            ),
        ]

    def read(self, tickers: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by ticker. Later writes do not affect the result."""
        manifest = self.manifest()
        return self._scan(
            manifest, manifest.folders, self._reads_source(manifest), tickers
        )

    def read_dated(
        self, since: date | None = None, tickers: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but from ``since`` onward. Intraday rows also include a UTC ``date`` column to filter on."""
        manifest = self.manifest()
        folders = [
            folder for folder in manifest.folders if not ends_before(folder, since)
        ]
        df = self._scan(
            manifest, folders, self._reads_source(manifest), tickers, dated=True
        )
        return df.where(F.col("date") >= since) if since else df

    def read_written_since(self, version: list | None) -> DataFrame | None:
        """Read the folders written after ``version``, or return None if rows may also have been deleted."""
        manifest = self.manifest()
        if (
            version is None
            or not manifest.last_replaced <= version[0] <= manifest.number
            or version[1] != self.version()[1]
        ):
            return None
        new_folders = [
            name
            for name in manifest.folders
            if int(name.removeprefix("write=").partition("_")[0]) > version[0]
        ]
        return self._scan(manifest, new_folders, with_source=False)

    def read_as_delivered(self, tickers: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but omit declared columns missing from the source files instead of filling them with nulls."""
        if not self._reads_source(self.manifest()):
            return self.read(tickers)
        source_cols = lower_case_columns(self.spark.read.parquet(self.source)).columns
        return self.read(tickers).select(
            [name for name in self.spec.columns if name in source_cols]
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._publish(self.manifest())

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows. Like all write methods, this returns the rows as written, including undeclared columns.

        Passing a ``batch`` ID makes the write idempotent across replays.
        """
        return self._write(self.manifest(), self._declared(df), batch, {})

    def upsert(self, df: DataFrame, batch: str | None = None, **notes) -> DataFrame:
        """Upsert rows by key, rewriting only the affected partitions. Expects one input row per key."""
        df = materialize(self._declared(df), "changes")
        manifest, existing_df = self._open_partitions_of(df)
        unchanged_df = existing_df.join(df, list(self.spec.key), "left_anti")
        self._write(
            manifest,
            df.select(existing_df.columns).unionByName(unchanged_df),
            batch,
            notes,
        )
        return df

    def replace(
        self, df: DataFrame, tickers: Sequence[str] | None = None, **notes
    ) -> DataFrame:
        """Overwrite the whole table, or only the rows of the given tickers."""
        manifest, df = self.manifest(), self._declared(df)
        if tickers is None or not self.exists():
            manifest.has_source, manifest.folders, manifest.storage = (
                False,
                [],
                asdict(self.storage),
            )
            manifest.types, manifest.last_replaced = (
                self.spec.types or dict(df.dtypes),
                manifest.number + 1,
            )
            return self._write(manifest, df, None, notes)
        df = materialize(df, "changes")
        manifest, existing_df = self._open_partitions_of(self.read(tickers))
        merged_df = union_all(
            [df, existing_df.where(~F.col("ticker").isin(list(tickers)))]
        )
        manifest.types, manifest.last_replaced = (
            self.spec.types or dict(merged_df.dtypes),
            manifest.number + 1,
        )
        self._write(manifest, merged_df, None, notes)
        return df

    def superseded_folders(self) -> list[str]:
        """List the folders that the current manifest does not reference, for storage retention policies to expire."""
        active_folders = {
            folder.partition("/")[0] for folder in self.manifest().folders
        }
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("write=") and name not in active_folders
        ]

    def _declared(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.spec.columns, f"the rows for {self.spec.name}")
        declared_cols = [
            F.col(name).cast(dtype) for name, dtype in self.spec.types.items()
        ]
        return df.select(
            *declared_cols,
            *[name for name in df.columns if name not in self.spec.types],
        )

    def _open_partitions_of(self, df: DataFrame) -> tuple[Manifest, DataFrame]:
        """Return a manifest that excludes the source and the partitions of ``df``, along with the excluded rows."""
        manifest = self.manifest()
        partitions = self._layout(manifest).partitions_of(df)
        affected = {
            name
            for name in manifest.folders
            if name.removeprefix(name.partition("/")[0]) in partitions
        }
        existing_df = self._scan(
            manifest, sorted(affected), self._reads_source(manifest), must_exist=False
        )
        manifest.has_source, manifest.folders, manifest.types = (
            False,
            sorted(set(manifest.folders) - affected),
            dict(existing_df.dtypes),
        )
        return manifest, existing_df

    def _write(
        self, manifest: Manifest, df: DataFrame, batch: str | None, notes: dict
    ) -> DataFrame:
        layout, name = self._layout(manifest), manifest.batches.get(batch)
        if name is None:
            name = f"write={manifest.number + 1}_{uuid.uuid4().hex[:8]}"
            manifest.folders += [
                name + partition for partition in layout.save(df, f"{self.path}/{name}")
            ]
            manifest.batches = dict(
                [*manifest.batches.items(), *([(batch, name)] if batch else [])][
                    -MAX_TRACKED_BATCHES:
                ]
            )
            manifest.notes |= notes
            self._publish(manifest)
        folder = f"{self.path}/{name}"
        return layout.load(folder, [folder], df.schema).select(df.columns)

    def _publish(self, manifest: Manifest) -> None:
        manifest.number += 1
        files.create_text(
            self.spark,
            f"{self.path}/_{manifest.number}.json",
            json.dumps(asdict(manifest)),
        )

    def _scan(
        self,
        manifest: Manifest,
        folders: list[str],
        with_source: bool,
        tickers: Sequence[str] | None = None,
        dated: bool = False,
        must_exist: bool = True,
    ) -> DataFrame:
        if must_exist and not (manifest.number or with_source or self.exists()):
            raise MissingTableError(
                f"There is no table {self.spec.name} at {self.source or self.path}"
            )
        layout, dfs = self._layout(manifest), []
        derived_cols = layout.date_column if dated else {}
        types = manifest.types | dict.fromkeys(derived_cols, "date")
        if folders:
            schema = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
            loaded_df = layout.load(
                self.path, [f"{self.path}/{name}" for name in folders], schema
            )
            dfs.append(layout.in_buckets_of(loaded_df, tickers).select(*types))
        if with_source:
            reader = (
                self.spark.read.schema(self.spec.schema)
                if self.spec.types
                else self.spark.read
            )
            dfs.append(reader.parquet(self.source).withColumns(derived_cols))
        df = union_all(dfs or [create_empty_df(self.spark, types)])
        filter_by_ticker = tickers is not None and "ticker" in df.columns
        return df.where(F.col("ticker").isin(list(tickers))) if filter_by_ticker else df

    def _layout(self, manifest: Manifest) -> Layout:
        return Layout(self.spark, self.spec, StorageSettings(**manifest.storage))

    def _reads_source(self, manifest: Manifest) -> bool:
        return (
            manifest.has_source
            and self.source is not None
            and files.exists(self.spark, self.source)
        )
