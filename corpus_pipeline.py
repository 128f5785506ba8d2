"""Pipeline from raw documents to a tokenized training mix. Each stage consumes the previous stage's full output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.language import LanguageModel
from candlemill.llm.line_dedup import remove_repeated_runs
from candlemill.llm.mixing import SourceMixer
from candlemill.llm.queries import read_table, round_trip_digests, plan_standard_mix
from candlemill.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Executor JVM memory peaks by the last stage. Small blocks shuffle more words but use less Python memory.
BPE_BLOCK_WORDS = 100_000


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification: null text, no letters, or a low confidence margin.

    The model is trained on the labelled documents, so the result is empty if none has a ``lang``.
    A null ``lang`` is filled with the prediction.
    """
    identified = LanguageModel.fit(docs).identify(docs).where(~F.col("rejected"))
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, and drop any documents this leaves with only whitespace."""
    cleaned = remove_repeated_runs(docs)
    is_unchanged = F.col("lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered = cleaned.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` per cluster. Documents without words are all retained."""
    return (
        JaccardJoin(docs, width=5, threshold=0.8)
        .deduplicated()
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times, with its original ID."""
    mixer = SourceMixer(docs)
    return mixer.mixed(plan_standard_mix(mixer)).select(DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE ``token_ids``, token count and round-trip digests."""
    return round_trip_digests(docs, block_words=BPE_BLOCK_WORDS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
