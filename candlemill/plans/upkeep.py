"""Warehouse maintenance: create, read and compact tables, and manage model versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import RAW_DAILY, RAW_HOURLY, TableSpec, all_tables
from candlemill.errors import MissingTableError
from candlemill.operators.frames import create_literal_df
from candlemill.workspace import Data, Workspace

_VERSION_TYPES = {
    "version": "string",
    "model": "string",
    "kind": "string",
    "trained_at": "string",
    "train_rows": "bigint",
    "train_tickers": "bigint",
    "in_use": "boolean",
}


def init_tables(spark: SparkSession, data: Data) -> DataFrame:
    """Create the two raw price tables with their declared schemas if they do not exist."""
    workspace = Workspace.of(spark, data)
    tables = [workspace.table(spec) for spec in (RAW_DAILY, RAW_HOURLY)]
    report = [
        {"table_name": table.spec.name, "created": not table.exists()}
        for table in tables
    ]
    for table in tables:
        table.create()
    return create_literal_df(
        spark, {"table_name": "string", "created": "boolean"}, report
    )


def read_table(spark: SparkSession, data: Data, *, table: str) -> DataFrame:
    """Read a table by name, regardless of its file format."""
    workspace = Workspace.of(spark, data)
    return workspace.read(_get_table_spec(workspace, table))


def compact_tables(
    spark: SparkSession, data: Data, *, tables: Sequence[str]
) -> DataFrame:
    """Compact tables, including their source files, into one directory per partition and list superseded directories.

    Nothing is deleted: expire those directories once no running job reads them.
    """
    workspace = Workspace.of(spark, data)
    report = []
    for table in [workspace.table(_get_table_spec(workspace, name)) for name in tables]:
        table.replace(table.read())
        report += [
            {"table_name": table.spec.name, "superseded_folder": path}
            for path in table.superseded_folders()
        ]
    return create_literal_df(
        spark, {"table_name": "string", "superseded_folder": "string"}, report
    )


def list_model_versions(spark: SparkSession, data: Data) -> DataFrame:
    """List the saved models, latest version first, and flag the active ones."""
    store = Workspace.of(spark, data).models
    active_versions = store.in_use()
    models = [
        {
            "version": version,
            "model": name,
            "in_use": active_versions.get(name) == version,
            **store.describe(version, name),
        }
        for version in store.versions()
        for name in store.model_names(version)
    ]
    return create_literal_df(spark, _VERSION_TYPES, models)


def roll_back_models(spark: SparkSession, data: Data, *, version: str) -> DataFrame:
    """Roll back the active models to an earlier version."""
    workspace = Workspace.of(spark, data)
    workspace.models.release(version)
    return list_model_versions(spark, workspace)


def _get_table_spec(workspace: Workspace, name: str) -> TableSpec:
    specs = all_tables(workspace.settings)
    if name not in specs:
        raise MissingTableError(
            f"There is no table {name}; choose among {', '.join(sorted(specs))}"
        )
    return specs[name]
