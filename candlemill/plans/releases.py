"""Champion/challenger retraining: a candidate is promoted only if it outperforms the champion on the same test rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog import RELEASE_DECISIONS
from candlemill.functions.metrics import mae, r2
from candlemill.models.forecaster import filter_eligible_rows, with_forecast
from candlemill.operators.datasets import naive_forecast
from candlemill.operators.features import with_features
from candlemill.operators.frames import create_literal_df, union_all
from candlemill.operators.promotion import outperforms_champion
from candlemill.plans import modelling
from candlemill.plans.derived import get_clean_daily
from candlemill.session import run_in_parallel
from candlemill.settings import Horizon, ValidationSettings
from candlemill.workspace import Data, Workspace

_OUTCOME_TYPES = {
    name: dtype
    for name, dtype in RELEASE_DECISIONS.types.items()
    if name not in ("run_id", "version")
}


def challenge_models(
    spark: SparkSession,
    data: Data,
    *,
    run_date: str | None = None,
    min_mae_improvement: float | None = None,
    min_r2_improvement: float | None = None,
) -> DataFrame:
    """Retrain both forests and promote each only if it outperforms the champion on the new test rows.

    Uses the prices before ``run_date``, or all prices by default. The thresholds default to the validation settings.
    Promoted models are saved under a new version tag, and every decision is recorded in ``release_decisions``. Returns
    the decisions with ``served_mae``, the MAE of the model that the forecasting jobs load afterwards.
    """
    workspace = Workspace.of(spark, data)
    horizons = workspace.settings.training.horizons
    defaults = workspace.settings.validation
    thresholds = ValidationSettings(
        (
            defaults.min_mae_improvement
            if min_mae_improvement is None
            else min_mae_improvement
        ),
        (
            defaults.min_r2_improvement
            if min_r2_improvement is None
            else min_r2_improvement
        ),
    )
    if run_date is None:
        matrix = modelling.stored_matrix(workspace, horizons)
    else:
        matrix = _build_matrix_before(workspace, date.fromisoformat(run_date))
    forests = run_in_parallel(
        spark,
        lambda horizon: modelling.train_forest_if_possible(workspace, matrix, horizon),
        horizons,
    )
    candidates = dict(zip(horizons, forests))
    decisions = evaluate_candidates(workspace, matrix, candidates, thresholds)
    promoted_models = {
        h.name: candidates[h]
        for h in horizons
        if decisions[h]["decision"] == "promoted"
    }
    record_decisions(
        workspace, decisions, modelling.publish(workspace, promoted_models)
    )

    evaluated_horizons = [horizon for horizon in horizons if candidates[horizon]]
    for horizon, served_model in modelling.saved_forests(
        workspace, evaluated_horizons
    ).items():
        predictions = with_forecast(_get_test_rows(matrix, horizon), served_model)
        decisions[horizon]["served_mae"] = predictions.agg(
            mae(actual="target")
        ).first()[0]
    return create_literal_df(
        spark, _OUTCOME_TYPES | {"served_mae": "double"}, list(decisions.values())
    )


def retrain_if_better(spark: SparkSession, data: Data) -> DataFrame:
    """Backfill a week of champion/challenger runs: first on the prices before last Sunday, then on all prices."""
    workspace = Workspace.of(spark, data)
    last_sunday = workspace.days_ago(workspace.today.isoweekday())
    runs = [
        challenge_models(spark, workspace, run_date=run_date)
        for run_date in (last_sunday.isoformat(), None)
    ]
    return union_all(
        run.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, run in enumerate(runs, start=1)
    )


def evaluate_candidates(
    workspace: Workspace,
    matrix: DataFrame,
    candidates: modelling.Forecasters,
    thresholds: ValidationSettings,
) -> dict[Horizon, dict]:
    """Return the candidate and champion test metrics and the resulting promotion ``decision`` for each horizon."""
    champions = modelling.saved_forests(workspace, list(candidates))

    def build_metrics(pred_column: str) -> Column:
        return F.struct(
            mae(pred_column, "target").alias("mae"),
            r2(pred_column, "target").alias("r2"),
        )

    def evaluate_horizon(horizon: Horizon) -> dict:
        test_df = _get_test_rows(matrix, horizon)
        candidate = candidates[horizon]
        champion = champions[horizon]
        if candidate is None:
            return {
                "horizon": horizon.name,
                "train_rows": 0,
                "test_rows": test_df.count(),
                "decision": "skipped",
            }
        models = {"candidate": candidate, "incumbent": champion}
        for name, model in models.items():
            test_df = with_forecast(test_df, model).withColumnRenamed("pred", name)
        is_promotable = F.lit(champion is None) | outperforms_champion(
            build_metrics("candidate"), build_metrics("incumbent"), thresholds
        )
        metrics_df = test_df.withColumn("baseline", naive_forecast(test_df)).agg(
            F.count("*").alias("test_rows"),
            mae("baseline", "target").alias("baseline_mae"),
            *[
                build_metrics(name)[metric].alias(f"{name}_{metric}")
                for name in models
                for metric in ("mae", "r2")
            ],
            F.when(is_promotable & F.lit(workspace.tickers is None), "promoted")
            .otherwise("rolled_back")
            .alias("decision"),
        )
        return {
            "horizon": horizon.name,
            "train_rows": candidate.train_rows,
        } | metrics_df.first().asDict()

    return dict(
        zip(candidates, run_in_parallel(workspace.spark, evaluate_horizon, candidates))
    )


def record_decisions(
    workspace: Workspace, decisions: Mapping[Horizon, dict], version: str | None
) -> None:
    """Append decisions to ``release_decisions``, tagged with the run's model version."""
    entries = [decision | {"version": version} for decision in decisions.values()]
    workspace.record(
        RELEASE_DECISIONS,
        create_literal_df(workspace.spark, RELEASE_DECISIONS.types, entries),
    )


def _build_matrix_before(workspace: Workspace, cutoff_date: date) -> DataFrame:
    settings = workspace.settings
    horizons = workspace.settings.training.horizons
    features = with_features(
        get_clean_daily(workspace).where(F.col("date") < cutoff_date), settings.features
    )
    return modelling.computed_matrix(features, settings, horizons)


def _get_test_rows(matrix: DataFrame, horizon: Horizon) -> DataFrame:
    return modelling.rows_of(filter_eligible_rows(matrix, horizon), "test")
