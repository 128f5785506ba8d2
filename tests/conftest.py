"""Fixtures for the Spark session, sample snapshots and workspaces populated with test data."""

import os
from pathlib import Path

import pytest

from candlemill import Settings, Workspace, build_session
from candlemill.catalog import all_tables
from tests.rows import NOW, write_rows


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def snapshots() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the snapshots sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(snapshots) -> str:
    return str(snapshots / "sf0.01")


@pytest.fixture
def workspace_with(spark, tmp_path_factory):
    """Return a factory for workspaces whose source folder holds the given rows, keyed by table name."""

    def make_workspace(
        settings: Settings = Settings(), **tables: list[dict]
    ) -> Workspace:
        folder = tmp_path_factory.mktemp("workspace")
        for name, rows in tables.items():
            write_rows(
                folder / "source" / f"{name}.parquet", all_tables(settings)[name], rows
            )
        return Workspace(
            spark,
            str(folder / "warehouse"),
            str(folder / "source"),
            NOW,
            settings=settings,
        )

    return make_workspace
