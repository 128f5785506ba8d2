"""Tests for byte-level BPE, using tiktoken as the reference."""

from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import bpe
from candlemill.llm.chunks import ChunkMemo, split_before_words
from candlemill.llm.queries import bpe_round_trip, resolve_tokenizer_file
from candlemill.llm.ragged import Ragged
from tests.llm.texts import EDGE_CASE_CHARACTERS, EDGE_CASE_ROWS, multiset


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_matches_tiktoken_and_round_trips(
    spark, sample, sample_documents, ranks
):
    encode = make_reference_encoder(ranks)
    expected = []
    for document in sample_documents:
        ids = encode(document["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), document["text"] or "")
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert multiset(bpe_round_trip(spark, sample)) == multiset(expected)


@pytest.mark.parametrize(
    "name, block_words", [("byte_bpe_50k", bpe.BLOCK_WORDS), ("byte_bpe_multi_50k", 3)]
)
def test_edge_case_rows_round_trip(table, name, block_words):
    ranks = bpe.read_ranks(resolve_tokenizer_file(f"{name}.tiktoken"))
    encode = make_reference_encoder(ranks)
    encoded = bpe.encode(
        table(EDGE_CASE_ROWS, extra="ids block bucket values"), ranks, block_words
    )
    assert multiset(encoded) == multiset(
        (doc_id, encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )
    decoded = bpe.decode(encoded, ranks).drop("ids")
    assert multiset(decoded) == multiset(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_bucket_count_scales_with_distinct_words_not_duplicates(
    table, ranks, monkeypatch
):
    counts, buckets_for = [], bpe._buckets_for
    monkeypatch.setattr(bpe, "BUCKET_WORDS", 1000)
    monkeypatch.setattr(
        bpe, "_buckets_for", lambda df: counts.append(buckets_for(df)) or counts[-1]
    )
    text = " ".join(map(str, range(30_000)))
    encoded = bpe.encode(
        table((doc_id, text) for doc_id in range(4)).repartitionByRange(4, "doc_id"),
        ranks,
    )
    ids = make_reference_encoder(ranks)(text)
    assert multiset(encoded) == multiset((doc_id, ids) for doc_id in range(4))
    assert counts == [pytest.approx(30, rel=0.3)]


def test_encode_preserves_input_partitioning(spark, ranks):
    documents = spark.range(0, 24, numPartitions=12).select(
        F.col("id").alias("doc_id"), F.lit("a word").alias("text")
    )
    partition_ids = bpe.encode(documents, ranks).select(
        "doc_id", F.spark_partition_id()
    )
    assert multiset(partition_ids) == multiset(
        (doc_id, doc_id // 2) for doc_id in range(24)
    )


def test_decode_preserves_other_columns_and_replaces_unknown_ids(table, ranks):
    rows = [(None,), ([],), ([ranks[b"a"], None, 10**7, -1],)]
    decoded = bpe.decode(
        table(rows, extra="row id token position bytes decoded", ids="array<int>"),
        ranks,
    )
    assert decoded.columns == [
        "ids",
        "row",
        "id",
        "token",
        "position",
        "bytes",
        "decoded",
    ]
    assert multiset(decoded.select("id", "decoded")) == multiset(
        [("id", b""), ("id", b""), ("id", "a���".encode())]
    )


def test_invalid_utf8_bytes_are_replaced(table, ranks):
    documents = table([(1, b"a\xffb")], doc_id="long", text="binary").withColumn(
        "text", F.col("text").cast("string")
    )
    assert (
        bpe.decode(bpe.encode(documents, ranks), ranks).first().decoded
        == "a�b".encode()
    )


def test_empty_input_returns_no_rows(table, ranks):
    assert bpe.decode(bpe.encode(table([]), ranks), ranks).collect() == []


def test_encode_word_matches_tiktoken(ranks):
    encode_unsplit = make_reference_encoder(ranks, r"[\s\S]+")

    @given(st.text("aelnst =-é", min_size=1, max_size=80))
    def check(word):
        assert bpe.encode_word(word.encode(), ranks) == encode_unsplit(word)

    check()


@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=12), max_size=4))
@settings(max_examples=1000, deadline=None)
def test_chunking_preserves_split_pattern_matches(texts):
    chunks, offsets = split_before_words(Ragged.of_binary(pa.array(texts, pa.string())))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_chunks = chunks[start:end].cast(pa.string()).to_pylist()
        matches = [
            word
            for chunk in text_chunks
            for word in regex.findall(bpe.SPLIT_PATTERN, chunk)
        ]
        assert matches == regex.findall(bpe.SPLIT_PATTERN, text)


def test_chunk_memo_computes_each_chunk_once_until_full(monkeypatch):
    monkeypatch.setattr("candlemill.llm.chunks.MEMO_CHUNKS", 2)
    cache_misses = []
    memo = ChunkMemo(
        lambda chunks: cache_misses.extend(chunks)
        or Ragged.of_lists([[len(chunk)] for chunk in chunks])
    )
    results = [
        memo(pa.array(chunks)).values.tolist()
        for chunks in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"bb"])
    ]
    assert results == [[1, 2, 1], [2, 3], [2]]
    assert cache_misses == ["a", "bb", "ccc", "bb"]
