"""Tests for the corpus query CLI."""

import pytest

from candlemill.llm import __main__ as command_line


def test_cli_writes_query_output_and_rejects_helper_names(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    path_args = ["--source", sample, "--output", f"{tmp_path}/texts"]
    command_line.main(["page_texts", *path_args])
    assert (
        spark.read.parquet(f"{tmp_path}/texts").count()
        == spark.read.parquet(f"{sample}/pages.parquet").count()
    )
    with pytest.raises(SystemExit):
        command_line.main(["read_table", *path_args])
