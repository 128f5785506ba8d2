"""Tests for model promotion and rollback."""

from dataclasses import replace

import pytest

from candlemill import Settings
from candlemill.catalog import RELEASE_DECISIONS
from candlemill.plans.releases import challenge_models, retrain_if_better
from candlemill.plans.upkeep import roll_back_models
from candlemill.plans.weekly_run import weekly_retrain
from tests.rows import make_price_history, values

FIRST_VERSION = "20260320_220000"
SMALL_FOREST_SETTINGS = Settings.from_json('{"training": {"trees": 3, "max_depth": 2}}')


@pytest.fixture
def workspace(workspace_with):
    return workspace_with(
        SMALL_FOREST_SETTINGS,
        raw_daily_prices=make_price_history("A", 170) + make_price_history("B", 99),
        raw_hourly_prices=[],
    )


def test_candidate_is_promoted_only_if_it_meets_improvement_thresholds(
    spark, workspace
):
    rows = sorted(retrain_if_better(spark, workspace).collect())
    expected_sizes = [
        (1, "long", 75, 19),
        (1, "short", 192, 49),
        (2, "long", 80, 20),
        (2, "short", 201, 52),
    ]
    assert [row[:4] for row in rows] == expected_sizes
    for row in rows:
        assert (row.incumbent_mae is None) == (row.run_no == 1)
        should_promote = row.run_no == 1 or (
            row.candidate_mae <= 0.99 * row.incumbent_mae
            and row.candidate_r2 >= row.incumbent_r2 + 0.05
        )
        assert row.decision == ("promoted" if should_promote else "rolled_back")
        assert row.served_mae == pytest.approx(
            row.candidate_mae if should_promote else row.incumbent_mae
        )
    assert values(workspace.read(RELEASE_DECISIONS), "decision") == sorted(
        row.decision for row in rows
    )
    assert "rolled_back" in {row.decision for row in rows}

    lenient_decisions_df = challenge_models(
        spark, workspace, min_mae_improvement=-9.0, min_r2_improvement=-99.0
    )
    assert (
        values(lenient_decisions_df, "decision") == ["promoted"] * 2
        and FIRST_VERSION not in workspace.models.in_use().values()
    )
    roll_back_models(spark, workspace, version=FIRST_VERSION)
    assert workspace.models.in_use() == {"short": FIRST_VERSION, "long": FIRST_VERSION}


def test_skips_horizon_without_training_rows(spark, workspace_with):
    decisions = sorted(
        challenge_models(
            spark,
            workspace_with(
                SMALL_FOREST_SETTINGS, raw_daily_prices=make_price_history("A", 9)
            ),
        ).collect()
    )
    assert decisions == [
        (horizon, 0, n_rows, *[None] * 5, "skipped", None)
        for horizon, n_rows in [("long", 0), ("short", 1)]
    ]
