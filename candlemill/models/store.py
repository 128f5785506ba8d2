"""Versioned model storage and release tracking.

Saving a model does not affect serving. A version becomes active only when it is released, which writes one
small manifest file, so a failed run leaves the previous models serving and a rollback is just another release.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from candlemill import files
from candlemill.errors import MissingModelError
from candlemill.models.forecaster import Forecaster
from candlemill.models.linear import LinearModel


@dataclass(frozen=True)
class ModelStore:
    """Model registry at ``path``, with metadata in ``versions/<tag>/<name>.json`` and manifests in ``releases/``."""

    spark: SparkSession
    path: str

    def new_version(self, label: str) -> str:
        """Reserve ``label`` as a version tag, adding a numeric suffix if it already exists."""
        existing_tags = set(self.versions())
        candidate_tags = itertools.chain(
            [label], (f"{label}-{suffix}" for suffix in itertools.count(2))
        )
        tag = next(tag for tag in candidate_tags if tag not in existing_tags)
        files.create_text(self.spark, f"{self._folder(tag)}/_reserved", "")
        return tag

    def save(
        self, version: str, name: str, forecaster: Forecaster, trained_at: datetime
    ) -> None:
        """Save a model under a version. Metadata is written last, so a partially written model is never visible."""
        if isinstance(forecaster.model, LinearModel):
            metadata = {"kind": "linear", "weights": list(forecaster.model.weights)}
        else:
            metadata = {"kind": "forest", "folder": f"{name}-{uuid.uuid4().hex[:8]}"}
            forecaster.model.save(f"{self._folder(version)}/{metadata['folder']}")
        metadata |= {
            "features": list(forecaster.features),
            "train_rows": forecaster.train_rows,
            "train_tickers": forecaster.train_tickers,
            "trained_at": trained_at.isoformat(),
        }
        files.create_text(
            self.spark,
            f"{self._folder(version)}/{name}.json",
            json.dumps(metadata, indent=2),
        )

    def load(self, name: str, version: str | None = None) -> Forecaster | None:
        """Load a model from ``version`` (default: its active version), or return None if it does not exist."""
        version = version or self.in_use().get(name)
        if version is None or name not in self.model_names(version):
            return None
        metadata = self.describe(version, name)
        if metadata["kind"] == "linear":
            model = LinearModel(metadata["weights"])
        else:
            model = RandomForestRegressionModel.load(
                f"{self._folder(version)}/{metadata['folder']}"
            )
        return Forecaster(
            model,
            metadata["features"],
            metadata["train_rows"],
            metadata["train_tickers"],
        )

    def release(self, version: str, only: Collection[str] | None = None) -> None:
        """Activate a version's models, or the subset in ``only``, in a single release. Other models are unaffected."""
        names = [
            name for name in self.model_names(version) if only is None or name in only
        ]
        if not names:
            raise MissingModelError(f"Version {version} holds no model")
        active_versions = self.in_use() | dict.fromkeys(names, version)
        release_number = max(self._release_numbers(), default=0) + 1
        files.create_text(
            self.spark,
            f"{self.path}/releases/{release_number}.json",
            json.dumps(active_versions, indent=2),
        )

    def in_use(self) -> dict[str, str]:
        """Return the active version for each model name."""
        numbers = self._release_numbers()
        return (
            json.loads(
                files.read_text(self.spark, f"{self.path}/releases/{max(numbers)}.json")
            )
            if numbers
            else {}
        )

    def versions(self) -> list[str]:
        """List all version tags in descending order."""
        return files.list_names(self.spark, f"{self.path}/versions")[::-1]

    def model_names(self, version: str) -> list[str]:
        """List the names of the models saved under a version."""
        return self._json_names(self._folder(version))

    def describe(self, version: str, name: str) -> dict:
        """Return the metadata saved with a model."""
        return json.loads(
            files.read_text(self.spark, f"{self._folder(version)}/{name}.json")
        )

    def _release_numbers(self) -> list[int]:
        return [int(name) for name in self._json_names(f"{self.path}/releases")]

    def _json_names(self, folder: str) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in files.list_names(self.spark, folder)
            if name.endswith(".json")
        ]

    def _folder(self, version: str) -> str:
        return f"{self.path}/versions/{version}"
