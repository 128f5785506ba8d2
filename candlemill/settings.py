"""Pipeline settings, their defaults and JSON configuration parsing."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from fractions import Fraction
from importlib import resources

from candlemill.errors import InvalidOptionError


@dataclass(frozen=True)
class DataSettings:
    """Input data settings. ``ticker`` is the default ticker for history lookups."""

    ticker: str = "ZYQX.RQ"
    min_rows_required: int = 100


@dataclass(frozen=True)
class FeatureSettings:
    """Lags and window lengths, measured in bars. Feature column names are derived from them."""

    lag_periods: tuple[int, ...] = (1, 2, 3, 4, 5)
    sma_periods: tuple[int, ...] = (7, 21)
    momentum_period: int = 7
    volatility_period: int = 14

    def __post_init__(self) -> None:
        periods = [
            *self.lag_periods,
            *self.sma_periods,
            self.momentum_period,
            self.volatility_period,
        ]
        if not all(isinstance(period, int) and period > 0 for period in periods):
            raise InvalidOptionError(f"Periods must be positive whole numbers: {self}")
        if len(set(self.model_columns)) < len(self.model_columns):
            raise InvalidOptionError(f"A period is listed twice: {self}")

    @property
    def lag_columns(self) -> list[str]:
        return [f"return_lag{lag}" for lag in self.lag_periods]

    @property
    def indicator_columns(self) -> list[str]:
        sma_columns = [f"sma_{period}" for period in self.sma_periods]
        return [
            *sma_columns,
            f"mom_{self.momentum_period}",
            f"vol_{self.volatility_period}",
        ]

    @property
    def table_columns(self) -> list[str]:
        """The columns that the feature table adds to each bar."""
        return ["return", "log_return", *self.indicator_columns]

    @property
    def model_columns(self) -> list[str]:
        """The model input columns, in order."""
        return [*self.lag_columns, *self.indicator_columns, "volume"]

    @property
    def lookback(self) -> int:
        """The number of preceding bars needed to compute a feature table row."""
        return max(
            max(self.sma_periods, default=1) - 1,
            self.momentum_period,
            self.volatility_period,
        )

    @property
    def model_lookback(self) -> int:
        """The number of preceding bars needed to compute the model inputs."""
        return max(self.lookback, max(self.lag_periods, default=0) + 1)


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon, with its minimum history per ticker and its cap on predicted returns."""

    name: str
    days: int
    min_rows: int
    max_abs_return: float

    def __post_init__(self) -> None:
        if self.days < 1:
            raise InvalidOptionError(
                f"The {self.name} horizon must be at least one trading day"
            )

    @property
    def target(self) -> str:
        return "y_day1" if (self.name, self.days) == ("short", 1) else f"y_{self.days}"

    @property
    def label(self) -> str:
        return f"{self.days}-day"


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split, horizons and random forest hyperparameters. Per-ticker models use a smaller leaf size."""

    test_size: float = 0.2
    random_state: int = 42
    short_horizon: int = 1
    long_horizon: int = 63
    min_rows: int = 50
    trees: int = 100
    max_depth: int = 4
    min_leaf_rows: int = 20
    ticker_min_leaf_rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise InvalidOptionError(
                f"test_size must lie between 0 and 1, not {self.test_size}"
            )

    @property
    def train_share(self) -> Fraction:
        """The training share as an exact fraction, so floating-point error cannot shift the split point."""
        return 1 - Fraction(str(self.test_size)).limit_denominator(10**6)

    @property
    def short(self) -> Horizon:
        return Horizon("short", self.short_horizon, min_rows=0, max_abs_return=0.5)

    @property
    def long(self) -> Horizon:
        return Horizon(
            "long", self.long_horizon, min_rows=self.min_rows, max_abs_return=1.0
        )

    @property
    def horizons(self) -> list[Horizon]:
        return [self.short, self.long]


@dataclass(frozen=True)
class ValidationSettings:
    """Minimum improvement of a candidate model over the current one: relative for MAE, absolute for R2."""

    min_mae_improvement: float = 0.01
    min_r2_improvement: float = 0.05


@dataclass(frozen=True)
class StorageSettings:
    """Partition granularity. A table keeps its original partitioning until it is replaced or compacted."""

    ticker_buckets: int = 8
    daily_period_days: int = 1024
    intraday_period_days: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.ticker_buckets, self.daily_period_days, self.intraday_period_days)
            < 1
        ):
            raise InvalidOptionError(f"Buckets and periods must be positive: {self}")


@dataclass(frozen=True)
class Settings:
    """All settings, grouped by JSON configuration section."""

    data: DataSettings = DataSettings()
    features: FeatureSettings = FeatureSettings()
    training: TrainingSettings = TrainingSettings()
    validation: ValidationSettings = ValidationSettings()
    storage: StorageSettings = StorageSettings()

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a JSON configuration. Omitted keys use their defaults; unknown keys raise an error."""
        sections = {}
        for name, values in _parse_section_entries(cls, json.loads(text)).items():
            section_cls = type(getattr(cls, name))
            sections[name] = section_cls(**_parse_section_entries(section_cls, values))
        return cls(**sections)


def read_bundled_config(name: str) -> str:
    """Return the contents of a JSON file bundled in the package's ``config`` folder."""
    return (resources.files("candlemill") / "config" / f"{name}.json").read_text(
        encoding="utf-8"
    )


def _parse_section_entries(section_cls: type, entries: dict) -> dict:
    unknown_keys = entries.keys() - {field.name for field in fields(section_cls)}
    if unknown_keys:
        raise InvalidOptionError(
            f"Unknown names in the configuration: {', '.join(sorted(unknown_keys))}"
        )
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in entries.items()
    }
