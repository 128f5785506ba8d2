"""Tests for token files: variable-byte encoding, on-disk layout, and lossless round trips."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm import varbyte
from candlemill.llm.chunks import strung_together
from candlemill.llm.queries import token_file_round_trip, resolve_tokenizer_file
from candlemill.llm.ragged import Ragged
from candlemill.llm.token_files import read_token_files, tokenize, write_token_files
from tests.llm.texts import EDGE_CASE_CHARACTERS, EDGE_CASE_ROWS, multiset


@pytest.fixture(scope="module")
def packed_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: as_bytes(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_sample_round_trips_in_doc_id_order(
    spark, sample, sample_documents, packed_ids
):
    expected, offset = [], 0
    for document in sorted(sample_documents, key=lambda document: document["doc_id"]):
        ids = packed_ids(document["text"])
        expected.append((document["doc_id"], offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert multiset(token_file_round_trip(spark, sample)) == multiset(expected)


def test_edge_case_rows_round_trip_with_contiguous_offsets(
    spark, table, tmp_path, packed_ids
):
    tokens = tokenize(
        table(EDGE_CASE_ROWS[::-1], extra="ids start shard"),
        resolve_tokenizer_file("byte_bpe_50k.json"),
        end_id=0,
    )
    write_token_files(tokens, output_dir := str(tmp_path / "with space"), shards=3)
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (doc_id, packed_ids(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]


def test_on_disk_byte_layout(spark, table, tmp_path):
    tokens = table(
        [(8, as_bytes([70_000, 5, 70_000])), (7, None), (9, as_bytes([4]))],
        doc_id="long",
        ids="binary",
    )
    write_token_files(tokens, str(output_dir := tmp_path / "out"), shards=1)
    assert (output_dir / "ids_by_rank.u32").read_bytes() == as_bytes([70_000, 4, 5])
    [shard] = output_dir.glob("*.svb")
    metadata = np.array([3, 0, 2, 8, 7, 8, 9, 0, 3, 1], "<i8").tobytes()
    assert shard.read_bytes() == metadata + bytes([0, 0]) + bytes(
        [0, 2, 0, 0, 1, 0, 0, 0]
    )

    # Simulate a truncated shard left by a task that failed mid-write.
    (output_dir / "shard-00000000-000000000000.svb").write_bytes(
        shard.read_bytes()[:40]
    )
    assert read_token_files(spark, str(output_dir)).count() == 3
    with pytest.raises(FileExistsError):
        write_token_files(tokens, str(output_dir))


def test_empty_table_round_trips(spark, table, tmp_path):
    write_token_files(
        tokenize(table([]), resolve_tokenizer_file("byte_bpe_50k.json"), 0),
        str(tmp_path / "out"),
    )
    assert read_token_files(spark, str(tmp_path / "out")).collect() == []


def test_rejects_non_byte_level_tokenizer(table):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(table([]), resolve_tokenizer_file("word_bpe_49k.json"), 0)


@given(
    st.lists(st.text(EDGE_CASE_CHARACTERS, min_size=1, max_size=4), max_size=8),
    st.integers(1, 5),
)
@settings(max_examples=1000, deadline=None)
def test_concatenating_chunks_preserves_pre_tokens(chunks, limit):
    def pre_tokenize(texts):
        return [
            word
            for text in texts
            for word, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        ]

    assert pre_tokenize(
        strung_together(Ragged.of_binary(pa.array(chunks, pa.string())), limit)
    ) == pre_tokenize(chunks)


def test_chunks_are_concatenated_only_at_word_starts():
    chunks = Ragged.of_binary(pa.array([" a", "\nb", "c", " d", " e", " ", " f"]))
    assert strung_together(chunks, most=4) == [" a\nb", "c d", " e", "  f"]


def test_varbyte_stores_widths_in_control_bytes():
    control, data = varbyte.encode(Ragged.of_lists([[255, 256, 65_536, 2**32 - 1]]))
    assert control.values.tolist() == [0b11_10_01_00]
    assert data.values.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255]


@given(
    st.lists(
        st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)))
    )
)
def test_varbyte_round_trips_arbitrary_rows(rows):
    ragged = Ragged.of_lists(rows)
    control, data = varbyte.encode(ragged)
    assert [
        row.tolist()
        for row in varbyte.decode(control.values, data.values, ragged.lengths)
    ] == rows
