"""Weekly retraining pipeline: builds new models, predictions and an evaluation report from raw prices."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import RETRAIN_LEDGER
from candlemill.errors import MissingModelError, summarize_error
from candlemill.functions.metrics import rmse
from candlemill.operators.frames import create_literal_df
from candlemill.plans import modelling
from candlemill.plans.cleaning import clean_daily, clean_hourly
from candlemill.plans.datasets import dataset_long, dataset_short
from candlemill.plans.features import features_daily
from candlemill.plans.releases import evaluate_candidates, record_decisions
from candlemill.settings import Horizon
from candlemill.workspace import Data, Workspace

log = logging.getLogger(__name__)


def weekly_retrain(
    spark: SparkSession,
    data: Data,
    *,
    skip_training: bool = False,
    keep_better: bool = False,
    resume: str | None = None,
) -> DataFrame:
    """Rebuild all derived tables, train and evaluate both forests, and promote them once every stage succeeds.

    The run ID is also the model version tag. Each stage is recorded in ``retrain_ledger`` when it ends, and a
    failure aborts the run. ``resume`` takes the ID of an interrupted run and skips its completed stages. With
    ``skip_training``, the active forests are used for scoring; otherwise the new ones are also logged for monitoring.
    With ``keep_better``, the champion stays active and is used for scoring unless the candidate outperforms it by
    the validation thresholds. A run on a subset of tickers promotes no models. Returns each stage's output size.
    """
    workspace = Workspace.of(spark, data)
    run = _RetrainingRun(
        workspace,
        resume or workspace.models.new_version(workspace.run_id),
        skip_training,
        keep_better,
    )
    log.info("Weekly run %s", run.run_id)
    completed_stages = (
        {row.stage for row in run.finished_stages().collect()} if resume else set()
    )
    for stage_no, (name, stage) in enumerate(run.stages().items(), start=1):
        if name not in completed_stages:
            run.perform(stage_no, name, stage)
    if run.renewed and modelling.release(
        workspace, run.run_id, [horizon.name for horizon in run.renewed]
    ):
        modelling.log_for_monitoring(workspace, run.run_id, run.renewed)
    return run.finished_stages().orderBy("stage_no")


class _RetrainingRun:
    """The stages and shared state of a single retraining run."""

    def __init__(
        self, workspace: Workspace, run_id: str, skip_training: bool, keep_better: bool
    ) -> None:
        self.workspace = workspace
        self.run_id = run_id
        self.skip_training = skip_training
        self.keep_better = keep_better
        self.horizons = workspace.settings.training.horizons
        self.ledger = workspace.table(RETRAIN_LEDGER)

    def stages(self) -> dict[str, Callable[[], dict]]:
        """Return the stages in execution order. Each stage saves its output and returns metrics for the ledger."""
        spark = self.workspace.spark
        workspace = self.workspace
        short, long = self.horizons
        return {
            "clean_daily": lambda: _collect_stats(clean_daily(spark, workspace)),
            "clean_hourly": lambda: _collect_stats(clean_hourly(spark, workspace)),
            "features_daily": lambda: _collect_stats(features_daily(spark, workspace)),
            "dataset_short": lambda: _collect_stats(dataset_short(spark, workspace)),
            "dataset_long": lambda: _collect_stats(dataset_long(spark, workspace)),
            "train_short": lambda: self._train(short),
            "train_long": lambda: self._train(long),
            "predict_short": lambda: self._predict(short),
            "predict_long": lambda: self._predict(long),
            "evaluation_summary": self._evaluate,
        }

    def perform(self, stage_no: int, name: str, stage: Callable[[], dict]) -> None:
        """Run a stage and record its status, metrics and duration in the ledger."""
        entry = {
            "run_id": self.run_id,
            "stage": name,
            "stage_no": stage_no,
            "status": "failed",
        }
        start_time = time.monotonic()
        try:
            entry |= stage() | {"status": "success"}
        except Exception as error:
            entry["error_message"] = summarize_error(error)
            raise
        finally:
            entry["duration_seconds"] = time.monotonic() - start_time
            log.info(
                "Stage %s: %s after %.1f s",
                name,
                entry["status"],
                entry["duration_seconds"],
            )
            self.ledger.append(
                create_literal_df(self.workspace.spark, RETRAIN_LEDGER.types, [entry])
            )

    def finished_stages(self) -> DataFrame:
        self.ledger.create()
        entries = self.ledger.read().where(
            (F.col("run_id") == self.run_id) & (F.col("status") == "success")
        )
        return entries.select("stage", "stage_no", "n_rows", "n_tickers", "test_rmse")

    @cached_property
    def renewed(self) -> list[Horizon]:
        """The horizons whose new forest should be promoted. Only valid after the training stages complete."""
        if self.skip_training:
            return []
        active_versions = self.workspace.models.in_use()
        horizons_to_evaluate = [
            h
            for h in self.horizons
            if self.keep_better and active_versions.get(h.name) != self.run_id
        ]
        if not horizons_to_evaluate:
            return self.horizons
        candidates = modelling.saved_forests(
            self.workspace, horizons_to_evaluate, self.run_id
        )
        decisions = evaluate_candidates(
            self.workspace, self._matrix, candidates, self.workspace.settings.validation
        )
        record_decisions(self.workspace, decisions, self.run_id)
        return [
            h
            for h in self.horizons
            if h not in horizons_to_evaluate or decisions[h]["decision"] == "promoted"
        ]

    @cached_property
    def _matrix(self) -> DataFrame:
        return modelling.stored_matrix(self.workspace, self.horizons)

    @cached_property
    def _forests(self) -> modelling.Forecasters:
        retained_champions = modelling.saved_forests(
            self.workspace, [h for h in self.horizons if h not in self.renewed]
        )
        return {
            **retained_champions,
            **modelling.saved_forests(self.workspace, self.renewed, self.run_id),
        }

    def _train(self, horizon: Horizon) -> dict:
        store = self.workspace.models
        forest = (
            self._forests[horizon]
            if self.skip_training
            else store.load(horizon.name, self.run_id)
        )
        if forest is None:
            if self.skip_training:
                raise MissingModelError(
                    f"Training cannot be skipped: no {horizon.name} model is in use"
                )
            forest = modelling.train_forest(self.workspace, self._matrix, horizon)
            store.save(self.run_id, horizon.name, forest, self.workspace.run_time)
        return {"n_rows": forest.train_rows, "n_tickers": forest.train_tickers}

    def _predict(self, horizon: Horizon) -> dict:
        predictions = modelling.write_predictions(
            self.workspace, self._matrix, horizon, self._forests[horizon]
        )
        return _collect_stats(predictions, rmse().alias("test_rmse"))

    def _evaluate(self) -> dict:
        sizes = modelling.dataset_sizes(self.workspace)
        return _collect_stats(
            modelling.write_evaluation(
                self.workspace, sizes, self._matrix, self._forests
            )
        )


def _collect_stats(df: DataFrame, *extra_aggs: Column) -> dict:
    counts = [
        F.count("*").alias("n_rows"),
        F.count_distinct("ticker").alias("n_tickers"),
    ]
    return df.agg(*counts, *extra_aggs).first().asDict()
