"""Names, schemas, keys and file formats of all tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from candlemill.settings import FeatureSettings, Horizon, Settings

# Derived partition columns: the end date of a row's time period, and the hash bucket of its ticker.
PERIOD, BUCKET = "period_end", "bucket"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. If ``types`` is empty, the schema depends on the settings and is inferred from the files.

    With ``read_by_day``, files include a date column and are sorted by ``time``, so date filters skip most data.
    """

    name: str
    types: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    time: str | None = None
    read_by_day: bool = False
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
DAILY_KEY = ("ticker", "date")
HOURLY_KEY = ("ticker", "ts", "interval")
DAILY_INTERVAL = "1d"
# Wildcard used in reports when a failure leaves the affected tickers unknown.
ALL_TICKERS = "*"

_STORED_VALUE_TYPES = dict.fromkeys(PRICE_COLUMNS, "double") | {"volume": "bigint"}
_FETCHED_VALUE_TYPES = dict.fromkeys(BAR_VALUE_COLUMNS, "double")
_FETCH_METADATA_TYPES = {
    "landing_seq": "bigint",
    "fetched_at": "timestamp_ntz",
    "ticker": "string",
}
_DAILY_BAR_TYPES = {"ticker": "string", "date": "date"} | _STORED_VALUE_TYPES
_HOURLY_BAR_TYPES = {
    "ticker": "string",
    "ts": "timestamp_ntz",
    "interval": "string",
} | _STORED_VALUE_TYPES
_BY_DAY_AND_TICKER = {"read_by_day": True, "partition_by": (PERIOD, BUCKET)}

# Price tables and derived tables.
RAW_DAILY = TableSpec(
    "raw_daily_prices", _DAILY_BAR_TYPES, DAILY_KEY, time="date", **_BY_DAY_AND_TICKER
)
RAW_HOURLY = TableSpec(
    "raw_hourly_prices",
    {"ingest_seq": "bigint"} | _HOURLY_BAR_TYPES,
    HOURLY_KEY,
    time="ts",
    **_BY_DAY_AND_TICKER,
)
CLEAN_DAILY = TableSpec(
    "raw_daily_prices_clean",
    _DAILY_BAR_TYPES,
    DAILY_KEY,
    time="date",
    partition_by=(PERIOD,),
)
CLEAN_HOURLY = TableSpec(
    "raw_hourly_prices_clean", _HOURLY_BAR_TYPES, HOURLY_KEY, time="ts"
)
FEATURES = TableSpec(
    "features_daily", key=DAILY_KEY, time="date", partition_by=(PERIOD,)
)
INTRADAY_SPANS = TableSpec(
    "intraday_spans",
    {"ticker": "string", "first_day": "date", "last_day": "date", "last_seq": "bigint"},
)
# Fetched daily bars already ingested by repair runs. bar_hash is null if the repair deleted the row.
INGESTED_DAILY = TableSpec(
    "landed_daily_bars_taken",
    {
        "landing_seq": "bigint",
        "repair_no": "bigint",
        "ticker": "string",
        "bar_hash": "bigint",
    },
)

# Source tables populated by downloads and earlier runs.
LANDED_DAILY = TableSpec(
    "landed_daily_bars",
    _FETCH_METADATA_TYPES | {"date_text": "string"} | _FETCHED_VALUE_TYPES,
)
LANDED_HOURLY = TableSpec(
    "landed_hourly_bars",
    _FETCH_METADATA_TYPES
    | {"interval": "string", "ts_text": "string"}
    | _FETCHED_VALUE_TYPES,
)
QUOTE_FILES = TableSpec(
    "quote_files",
    {"file_id": "bigint", "ticker": "string", "interval": "string", "body": "string"},
)
PREDICTION_FILES = TableSpec(
    "prediction_files",
    {
        "file_id": "bigint",
        "ticker": "string",
        "horizon": "string",
        "written_at": "timestamp_ntz",
        "body": "string",
    },
)
METRIC_LINES = TableSpec(
    "metric_lines", {"line_seq": "bigint", "ticker": "string", "line": "string"}
)
RUN_DOCUMENTS = TableSpec(
    "run_documents",
    dict.fromkeys(["run_id", "ticker", "stages_json", "results_json"], "string"),
    key=("run_id", "ticker"),
)
MARKETS = TableSpec(
    "markets",
    {
        "market": "string",
        "time_zone": "string",
        "opens_minute": "int",
        "session_minutes": "int",
    },
)
MARKET_HOLIDAYS = TableSpec("market_holidays", {"market": "string", "date": "date"})
MODEL_VERSIONS = TableSpec(
    "model_versions",
    {
        "version_id": "bigint",
        "ticker": "string",
        "horizon": "string",
        "version_tag": "string",
        "trained_at": "timestamp_ntz",
    },
)
PREDICTION_LOG = TableSpec(
    "prediction_log",
    {
        "log_seq": "bigint",
        "ticker": "string",
        "horizon": "string",
        "version_id": "bigint",
        "date": "date",
        "pred": "double",
        "actual": "double",
    },
)

# Reports, ledgers and models that jobs write.
METRIC_POINTS = TableSpec(
    "metric_points",
    {
        "line_seq": "bigint",
        "ticker": "string",
        "name": "string",
        "timestamp": "timestamp_ntz",
        "value": "double",
        "tags": "map<string,string>",
        "append_no": "bigint",
        "metric": "string",
    },
    format="json",
    partition_by=("metric",),
)
HEALTH_REPORTS = TableSpec(
    "health_reports",
    {
        "ticker": "string",
        "checked_at": "timestamp_ntz",
        "models_available": "boolean",
        "features_stale": "boolean",
        "data_quality_score": "double",
        "performance_score": "double",
        "warning_alerts": "int",
        "critical_alerts": "int",
        "alerts": "array<struct<rule:string,severity:string,value:double,message:string>>",
    },
    format="json",
)

_EVALUATION_TYPES = {
    "ticker": "string",
    "horizon": "string",
    "rows_total": "bigint",
    "rows_test": "bigint",
    "model_present": "boolean",
} | {
    f"{forecast}_{metric}": "double"
    for forecast in ("baseline", "model")
    for metric in ("mae", "rmse", "r2")
}
EVALUATION_CSV = TableSpec("evaluation_summary", _EVALUATION_TYPES, format="csv")
EVALUATION_JSON = TableSpec("evaluation_summary_json", _EVALUATION_TYPES, format="json")

STAGE_LEDGER = TableSpec(
    "run_stage_ledger",
    {
        "ticker": "string",
        "run_id": "string",
        "stage_no": "int",
        "ts": "timestamp_ntz",
        "stage": "string",
        "status": "string",
        "rows_processed": "bigint",
        "duration_seconds": "double",
        "error_message": "string",
    },
)
RETRAIN_LEDGER = TableSpec(
    "retrain_ledger",
    {
        "run_id": "string",
        "stage": "string",
        "stage_no": "int",
        "status": "string",
        "n_rows": "bigint",
        "n_tickers": "bigint",
        "test_rmse": "double",
        "duration_seconds": "double",
        "error_message": "string",
    },
)
RELEASE_DECISIONS = TableSpec(
    "release_decisions",
    {
        "run_id": "string",
        "version": "string",
        "horizon": "string",
        "train_rows": "bigint",
        "test_rows": "bigint",
    }
    | dict.fromkeys(
        [
            "baseline_mae",
            "candidate_mae",
            "candidate_r2",
            "incumbent_mae",
            "incumbent_r2",
        ],
        "double",
    )
    | {"decision": "string"},
)
REPAIR_REPORTS = TableSpec(
    "repair_reports",
    {
        "run_id": "string",
        "table_name": "string",
        "ticker": "string",
        "deleted_incomplete": "bigint",
        "deleted_repeats": "bigint",
    },
)
SKIPPED_FILES = TableSpec(
    "skipped_files",
    {
        "run_id": "string",
        "kind": "string",
        "file_id": "bigint",
        "ticker": "string",
        "status": "string",
    },
)
UNTRAINED_TICKERS = TableSpec(
    "untrained_tickers",
    {
        "run_id": "string",
        "model": "string",
        "horizon": "string",
        "ticker": "string",
        "n_rows": "bigint",
    },
)
TICKER_MODELS = TableSpec(
    "ticker_models",
    {
        "ticker": "string",
        "horizon": "string",
        "train_rows": "bigint",
        "features": "array<string>",
        "depth": "int",
        "split_feature": "array<int>",
        "threshold": "array<double>",
        "leaf_value": "array<double>",
    },
)

# Maintained by the streaming jobs. Tables ending in _seen hold their per-bar state.
SEEN_BARS = replace(RAW_HOURLY, name="live_daily_bars_seen")
STREAMED_BARS = replace(
    RAW_HOURLY,
    name="streamed_hourly_bars_seen",
    types=_HOURLY_BAR_TYPES | {"landing_seq": "bigint"},
)
LIVE_DAILY_BARS = replace(
    RAW_DAILY, name="live_daily_bars", types=_DAILY_BAR_TYPES | {"n_bars": "bigint"}
)
SEEN_KEYS = TableSpec(
    "live_hourly_checks_seen",
    {name: RAW_HOURLY.types[name] for name in HOURLY_KEY}
    | {"n_rows": "bigint", "null_prices": "bigint"},
    time="ts",
    **_BY_DAY_AND_TICKER,
)
LIVE_HOURLY_CHECKS = TableSpec(
    "live_hourly_checks",
    {"ticker": "string", "date": "date"}
    | dict.fromkeys(
        ["n_rows", "duplicate_keys", "null_prices", "future_timestamps"], "bigint"
    ),
    DAILY_KEY,
    time="date",
    **_BY_DAY_AND_TICKER,
)
LIVE_METRIC_DAYS = TableSpec(
    "live_metric_days",
    {"ticker": "string", "name": "string", "date": "date", "n_points": "bigint"}
    | dict.fromkeys(["min_value", "max_value", "mean_value", "latest_value"], "double"),
    key=("ticker", "name", "date"),
    time="date",
    **_BY_DAY_AND_TICKER,
)
LIVE_VERSION_ERRORS = TableSpec(
    "live_version_errors",
    {
        "version_id": "bigint",
        "ticker": "string",
        "horizon": "string",
        "version_tag": "string",
    }
    | {
        "n_rows": "bigint",
        "mae": "double",
        "rmse": "double",
        "r2": "double",
        "degraded": "boolean",
    },
    key=("version_id",),
    partition_by=(BUCKET,),
)


def dataset_table(horizon: Horizon) -> TableSpec:
    """Return the table spec for a horizon's features and target."""
    return TableSpec(f"dataset_{horizon.name}", key=DAILY_KEY, time="date")


def predictions_table(horizon: Horizon) -> TableSpec:
    """Return the table spec for a horizon's exported test-period predictions."""
    types = {"ticker": "string", "date": "date", "pred": "double", "actual": "double"}
    return TableSpec(f"{horizon.name}_predictions", types, format="csv")


def latest_features_table(features: FeatureSettings) -> TableSpec:
    """Return the table spec for each ticker's latest features, in model input order."""
    feature_types = dict.fromkeys(features.model_columns, "double") | {
        "volume": "bigint"
    }
    types = {"ticker": "string", "date": "date", "close": "double"} | feature_types
    return TableSpec("features_latest", types, key=("ticker",), format="csv")


def live_features_table(features: FeatureSettings) -> TableSpec:
    """Return the table spec for each ticker's latest features and the bars used to compute them."""
    latest = latest_features_table(features)
    history = {"history": "array<struct<date:date,close:double,volume:bigint>>"}
    return replace(
        latest,
        name="live_features",
        types=latest.types | history,
        format="parquet",
        partition_by=(BUCKET,),
    )


def all_tables(settings: Settings) -> dict[str, TableSpec]:
    """Return all table specs, keyed by name."""
    static_specs = [
        value for value in globals().values() if isinstance(value, TableSpec)
    ]
    horizon_specs = [
        factory(h)
        for factory in (dataset_table, predictions_table)
        for h in settings.training.horizons
    ]
    feature_specs = [
        factory(settings.features)
        for factory in (latest_features_table, live_features_table)
    ]
    return {spec.name: spec for spec in [*static_specs, *horizon_specs, *feature_specs]}
