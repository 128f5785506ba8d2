"""Fixtures for the sample tables and small test DataFrames."""

import pyarrow.parquet as pq
import pytest

from candlemill.operators.frames import create_literal_df


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds DataFrames from tuples. Each name in ``extra`` adds a column holding that name."""

    def make_df(rows, extra: str = "", **schema: str):
        schema = schema or {"doc_id": "long", "text": "string"}
        extra_columns = {name: name for name in extra.split()}
        records = [dict(zip(schema, row)) | extra_columns for row in rows]
        return create_literal_df(
            spark, schema | dict.fromkeys(extra_columns, "string"), records
        )

    return make_df


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, spark):
    """Run a test twice: with the default join settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr("candlemill.llm.frames.BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
