"""Tests that compare each deterministic job with its SQL definition on the sample snapshot."""

import pytest

from candlemill.cli import discover_jobs
from candlemill.definitions import load_sql_definitions
from candlemill.plans.daily_run import refresh_run
from candlemill.plans.monitoring import health_alerts
from tests.comparing import assert_matches_reference


@pytest.mark.parametrize(
    "name", sorted(discover_jobs().keys() & load_sql_definitions().keys())
)
def test_job_matches_sql_definition(spark, sample, name):
    assert_matches_reference(discover_jobs()[name](spark, sample), sample, name)


def test_refresh_ledger_matches_sql_definition_excluding_duration(spark, sample):
    ledger = refresh_run(spark, sample)
    assert_matches_reference(
        ledger.drop("duration_seconds"), sample, "refresh_stage_outcomes"
    )
    assert ledger.where("duration_seconds >= 0").count() == ledger.count()


def test_alerts_match_sql_definition_excluding_message(spark, sample):
    alerts = health_alerts(spark, sample)
    assert_matches_reference(alerts.drop("message"), sample, "raised_alerts")
    assert all(row.message.endswith(".") for row in alerts.collect())
