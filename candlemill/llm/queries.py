"""Queries that run each operator with its production settings on a full table at ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import bpe
from candlemill.llm.exact_search import exact_top_k
from candlemill.llm.forest_search import approximate_top_k
from candlemill.llm.html_text import extract_main_text
from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.language import LanguageModel
from candlemill.llm.line_dedup import remove_repeated_runs
from candlemill.llm.mixing import SourceMixer, assign_cyclic_weights
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.token_files import read_token_files, tokenize, write_token_files
from candlemill.session import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with sources weighted 1, 2, 3 round-robin."""
    mixer = SourceMixer(read_table(spark, folder, "documents"))
    return mixer.selection(plan_standard_mix(mixer))


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the 32k SentencePiece vocabulary as a unigram model."""
    return count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token IDs and the decoded text."""
    return round_trip_digests(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("token_ids")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of at least three lines or fifty words across the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_runs(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by integer inner product, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return exact_top_k(
        embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10, scale=1024
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in the shared directory, then read them back and summarize each document."""
    documents = read_table(spark, folder, "documents")
    output_path = new_scratch_path(spark, "token-files")
    tokens = tokenize(
        documents,
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        END_ID,
        compact=True,
    )
    write_token_files(tokens, output_path)
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, with one third of the documents held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    predictions = LanguageModel.fit(documents.where(~is_held_out)).identify(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), width=5, threshold=0.8
    ).groups()


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th embedding by forest search, excluding self-matches."""
    embeddings = read_table(spark, folder, "embeddings")
    return approximate_top_k(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def plan_standard_mix(mixer: SourceMixer) -> DataFrame:
    """Plan a corpus-sized mix weighted by SOURCE_WEIGHTS, with at most three epochs per source."""
    return mixer.plan(
        assign_cyclic_weights(mixer.sources, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def round_trip_digests(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    block_words: int = bpe.BLOCK_WORDS,
) -> DataFrame:
    """Encode and decode, returning ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``."""
    ranks = bpe.read_ranks(
        resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode_and_decode(documents, ranks, block_words).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("ids").alias("token_ids"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Pass tokenizer_dir or set TOKENIZER_DIR to the folder with the vocabulary files"
        )
    return Path(folder) / name
