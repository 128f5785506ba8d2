"""Read access to derived tables for downstream jobs.

Each stored table records its *lineage*: the version of the raw daily prices and the parameters it was built with.
A table is reused only if both still match and is otherwise recomputed on the fly, so results do not depend on which
jobs ran earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.catalog import (
    CLEAN_DAILY,
    DAILY_KEY,
    FEATURES,
    RAW_DAILY,
    TableSpec,
    dataset_table,
)
from candlemill.operators.cleaning import clean_daily_bars
from candlemill.operators.datasets import (
    build_dataset,
    build_model_matrix,
    with_targets,
)
from candlemill.operators.features import with_features
from candlemill.operators.frames import require_columns, union_all
from candlemill.settings import Horizon
from candlemill.workspace import Workspace


def build_lineage_metadata(
    workspace: Workspace, spec: TableSpec, *build_params: object
) -> dict:
    """Build the lineage metadata to write with a derived table.

    ``build_params`` must include every setting and filter threshold that the table's rows depend on. A run on a subset
    of tickers leaves the others unchanged, so it does not advance the recorded source version.
    """
    is_full_run = workspace.tickers is None
    source_version = (
        workspace.table(RAW_DAILY).version()
        if is_full_run
        else get_source_prices_version(workspace, spec, *build_params)
    )
    return {"prices": source_version, "recipe": repr(build_params)}


def get_source_prices_version(
    workspace: Workspace, spec: TableSpec, *build_params: object
) -> list | None:
    """Return the raw daily prices version that a table fully reflects, or ``None`` if ``build_params`` differ."""
    metadata = workspace.table(spec).manifest().notes
    return metadata["prices"] if metadata.get("recipe") == repr(build_params) else None


def get_clean_daily(workspace: Workspace) -> DataFrame:
    """Read or compute the clean daily bars."""
    if _is_usable(workspace, CLEAN_DAILY):
        return workspace.read(CLEAN_DAILY)
    return clean_daily_bars(workspace.read(RAW_DAILY))


def get_features(workspace: Workspace) -> DataFrame:
    """Read or compute the daily features."""
    if _is_usable(workspace, FEATURES, workspace.settings.features):
        return workspace.read(FEATURES)
    return with_features(get_clean_daily(workspace), workspace.settings.features)


def get_complete_features(workspace: Workspace) -> DataFrame:
    """Return the same rows as ``get_features``.

    After a refresh, features are computed only for the tickers it excluded for insufficient history.
    """
    settings = workspace.settings
    is_refreshed = _is_usable(
        workspace, FEATURES, settings.features, settings.data.min_rows_required
    )
    if not (is_refreshed and workspace.table(RAW_DAILY).exists()):
        return get_features(workspace)
    stored_features = workspace.read(FEATURES)
    refreshed_tickers = stored_features.select(
        F.col("ticker").alias("refreshed")
    ).distinct()
    excluded_bars = get_clean_daily(workspace).join(
        refreshed_tickers, F.col("ticker").eqNullSafe(F.col("refreshed")), "left_anti"
    )
    return stored_features.unionByName(with_features(excluded_bars, settings.features))


def get_dataset(workspace: Workspace, horizon: Horizon) -> DataFrame:
    """Read or compute the supervised dataset for a horizon."""
    spec = dataset_table(horizon)
    settings = workspace.settings.features
    if not _is_usable(workspace, spec, settings, horizon.days):
        return build_dataset(get_features(workspace), settings, horizon)
    dataset = workspace.read(spec)
    require_columns(dataset, [horizon.target, *settings.model_columns], spec.name)
    return dataset


def has_stored_dataset(workspace: Workspace, horizon: Horizon) -> bool:
    """Return whether a horizon's dataset can be read from its table instead of being recomputed."""
    return _is_usable(
        workspace, dataset_table(horizon), workspace.settings.features, horizon.days
    )


def get_model_matrix(workspace: Workspace, horizons: Sequence[Horizon]) -> DataFrame:
    """Build the model matrix for the horizons. If no dataset is stored, they share a single pass over the features."""
    settings = workspace.settings
    if any(has_stored_dataset(workspace, horizon) for horizon in horizons):
        matrix = union_all(
            build_model_matrix(get_dataset(workspace, horizon), settings, [horizon])
            for horizon in horizons
        )
    else:
        matrix = build_model_matrix(
            with_targets(get_features(workspace), settings.features, horizons),
            settings,
            horizons,
        )
    feature_cols = settings.features.model_columns
    return matrix.select(
        "horizon", *DAILY_KEY, "row_no", "ticker_rows", "split", *feature_cols, "target"
    )


def _is_usable(workspace: Workspace, spec: TableSpec, *build_params: object) -> bool:
    """Return whether the table exists and its lineage is up to date.

    Without raw prices the table cannot be recomputed, so a caller-supplied table is accepted as is.
    """
    if not workspace.table(spec).exists():
        return False
    raw_table = workspace.table(RAW_DAILY)
    return (
        get_source_prices_version(workspace, spec, *build_params) == raw_table.version()
        or not raw_table.exists()
    )
