"""Tests for tokenization optimizations: word caching across tasks and compact token IDs."""

from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import chunks, token_files
from candlemill.llm.queries import resolve_tokenizer_file
from candlemill.llm.ragged import Ragged
from candlemill.llm.token_files import read_token_files, tokenize, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, multiset


def bytes_as_numbers(rows):
    return Ragged(rows.values.astype(np.uint32), rows.offsets)


def test_later_task_on_same_worker_encodes_only_uncached_words(monkeypatch):
    encoded_words = []

    def record_words(words, most):
        encoded_words.append(sorted(words.to_bytes()))
        return chunks.strung_together(words, most)

    monkeypatch.setattr(token_files, "strung_together", record_words)
    broadcast = SimpleNamespace(
        value=resolve_tokenizer_file("byte_bpe_50k.json").read_text()
    )
    for text in ("salt and pepper and oil", "salt and vinegar and oil"):
        [batch] = token_files._tokenize_batches(
            [pa.record_batch({"doc_id": [1], "text": [text]})], broadcast, 0
        )
        expected = [*Tokenizer.from_str(broadcast.value).encode(text).ids, 0]
        assert Ragged.of_binary(batch["ids"], "<u4").values.tolist() == expected
    assert encoded_words == [[b" and", b" oil", b" pepper", b"salt"], [b" vinegar"]]


@given(
    st.lists(st.lists(st.binary(max_size=20))),
    st.sampled_from([1, 4, 16]),
    st.sampled_from([0, 200, 1 << 20]),
)
@example(
    [
        [b"", b"\0", b"\0\0", b"same start A same ending"],
        [b"same start B same ending"],
        [],
    ],
    16,
    1 << 20,
)
@settings(deadline=None)
def test_hash_collisions_and_cache_resets_do_not_affect_results(
    batches, slot_bits, max_bytes
):
    with patch.multiple(chunks, CACHE_SLOT_BITS=slot_bits, CACHE_BYTES=max_bytes):
        cache = chunks.ChunkCache(bytes_as_numbers)
        for words in batches * 2:
            assert [
                bytes(row.tolist()) for row in cache(pa.array(words, pa.binary()))
            ] == words


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 1000)
    cache = chunks.ChunkCache(bytes_as_numbers)
    for i in range(300):
        cache(pa.array([b" word%d" % i]))
        assert cache.nbytes < 1100


def test_compact_ids_use_half_the_bytes_and_round_trip_identically(
    spark, table, tmp_path
):
    path = resolve_tokenizer_file("byte_bpe_50k.json")
    wide_df, compact_df = (
        tokenize(table(EDGE_CASE_ROWS), path, 65_535, compact=compact)
        for compact in (False, True)
    )
    assert sum(len(row.ids) for row in wide_df.collect()) == 2 * sum(
        len(row.ids16) for row in compact_df.collect()
    )
    write_token_files(wide_df, wide_dir := str(tmp_path / "wide"))
    write_token_files(compact_df, compact_dir := str(tmp_path / "compact"))
    assert multiset(read_token_files(spark, wide_dir)) == multiset(
        read_token_files(spark, compact_dir)
    )


@pytest.mark.parametrize(("end_id", "added_tokens"), [(65_536, 0), (0, 16_000)])
def test_falls_back_to_uint32_when_ids_may_overflow_uint16(
    table, tmp_path, end_id, added_tokens
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.add_special_tokens([f"<extra{i}>" for i in range(added_tokens)])
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    [row] = tokenize(
        table([(1, "salt")]).coalesce(1), path, end_id, compact=True
    ).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [
        *tokenizer.encode("salt").ids,
        end_id,
    ]
