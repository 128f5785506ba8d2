"""Tests for the operators' executor resource usage: retained memory, read buffers and small files."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.llm import frames
from candlemill.llm.components import connected_components
from candlemill.llm.mixing import SourceMixer

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"

# Runs in a fresh interpreter, like a Python worker. The 8 MB input text is synthetic.
RETAINED_MEMORY_SCRIPT = """
import re
from pathlib import Path

import pyarrow as pa

from candlemill.llm import bpe

def megabytes_after(batch):
    for _ in bpe._explode_words([batch], bpe.BLOCK_WORDS):
        pass
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) >> 10

small, large = (pa.record_batch({"doc_id": [1], "text": ["a b " * times]}) for times in (1, 2_000_000))
before = megabytes_after(small)
print(megabytes_after(large) - before)
"""


@pytest.fixture
def many_partitions(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_worker_releases_memory_after_task():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", RETAINED_MEMORY_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(retained_mb) < 20


@pytest.mark.parametrize(
    "chosen", [None, VECTORED_READS, f"spark.hadoop.{VECTORED_READS}"]
)
def test_vectored_reads_are_disabled_unless_explicitly_enabled(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(chosen, "true")
    SourceMixer(session.sql("SELECT 1 AS doc_id, 'a b' AS text, 'web' AS source"))
    assert (session.conf.get(VECTORED_READS, "true") == "true") == bool(chosen)


def test_small_output_is_compacted_into_few_files(many_partitions):
    edges = many_partitions.range(1, 2000).select(
        F.col("id").alias("a"), F.lit(0).alias("b")
    )
    components = connected_components(edges)
    assert sorted(components.collect()) == [(node, 0) for node in range(2000)]
    assert (
        len(components.inputFiles()) <= many_partitions.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_files", [1, 2])
def test_large_input_keeps_full_write_parallelism(
    many_partitions, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(frames, "INPUT_BYTES_PER_FILE", 10)
    many_partitions.range(0, 20_000, 1, n_files).write.parquet(
        folder := f"{tmp_path}/100% of the rows"
    )
    materialized = frames.materialize_compacted(
        many_partitions.read.parquet(folder).distinct(), "numbers"
    )
    assert materialized.count() == 20_000
    assert len(materialized.inputFiles()) == frames.get_shuffle_partitions(
        many_partitions
    )
