"""Tests that compare token counts with the unigram models of the tokenizers and sentencepiece libraries."""

import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from candlemill.llm.queries import token_counts, resolve_tokenizer_file
from candlemill.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.texts import EDGE_CASE_CHARACTERS, EDGE_CASE_ROWS, multiset

# Protocol buffer fields to append to a model file: the model type "unigram", and a piece "of▁the" of score 0.
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
CROSS_WORD_PIECE_PROTO = b"\x0a\x0a\x0a\x08" + "of▁the".encode()


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_file("piece_bpe_32k.model")


def make_reference_counter(model_path):
    """Return a function that counts tokens by tokenizing the full text."""
    model = SentencePieceProcessor(model_file=str(model_path))
    normal_ids = [
        piece_id
        for piece_id in range(3, model.get_piece_size())
        if not model.is_byte(piece_id)
    ]
    pieces = [
        ("\0unknown\0", 0.0),
        *((model.id_to_piece(i), model.get_score(i)) for i in normal_ids),
    ]
    unigram = Unigram(pieces, unk_id=0)

    def count(text):
        tokens = unigram.tokenize(model.normalize(text or ""))
        return sum(1 if token.id else len(token.value.encode()) for token in tokens)

    return count


def test_sample_token_counts_match_reference(
    spark, sample, sample_documents, model_path
):
    count = make_reference_counter(model_path)
    expected = [
        (document["doc_id"], count(document["text"])) for document in sample_documents
    ]
    assert multiset(token_counts(spark, sample)) == multiset(expected)


def test_count_tokens_handles_edge_case_rows_and_empty_table(table, model_path):
    count = make_reference_counter(model_path)
    counts_df = count_tokens(table(EDGE_CASE_ROWS, extra="n_tokens"), model_path)
    assert multiset(counts_df) == multiset(
        (doc_id, count(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(table([]), model_path).collect() == []


def test_piece_can_span_word_boundaries(table, model_path, tmp_path):
    (cross_word_path := tmp_path / "spanning.model").write_bytes(
        model_path.read_bytes() + CROSS_WORD_PIECE_PROTO
    )
    text = "1of the 2of the"
    assert count_tokens(
        table([(1, text)]), cross_word_path
    ).first().n_tokens == make_reference_counter(cross_word_path)(text)
    assert make_reference_counter(cross_word_path)(text) < make_reference_counter(
        model_path
    )(text)


def test_counts_match_sentencepiece_in_unigram_mode(model_path):
    proto = model_path.read_bytes() + UNIGRAM_MODEL_PROTO
    counter = UnigramCounter.of_model(SentencePieceProcessor(model_proto=proto))
    # SentencePiece uses float32, so -8 and -13 are indistinguishable once added to -1e9. A score of -1e5 still ranks last.
    model = SentencePieceProcessor(
        model_proto=proto.replace(struct.pack("<f", -1e9), struct.pack("<f", -1e5))
    )

    @example(["he"])
    @given(
        st.lists(
            st.text(EDGE_CASE_CHARACTERS.replace(" ", "").replace("▁", ""), max_size=9),
            max_size=9,
        )
    )
    def assert_counts_match(suffixes):
        # Start each word with a letter: a standalone space scores low enough to cause float32 rounding in SentencePiece.
        text = " ".join(f"t{suffix}" for suffix in suffixes)
        assert counter.count(model.normalize(text).replace("▁", " ")) == len(
            model.encode(text)
        )

    assert_counts_match()


@given(
    scores=st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    text=st.text("abéx", max_size=14),
    byte_fallback=st.booleans(),
)
@settings(max_examples=1500, deadline=None)
def test_ties_and_unknown_characters_match_tokenizers_library(
    scores, text, byte_fallback
):
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in "abéx".encode())]
    unigram = Unigram(
        [*reserved, *scores.items()], unk_id=0, byte_fallback=byte_fallback
    )
    assert UnigramCounter(scores, byte_fallback).count(text) == len(
        unigram.tokenize(text)
    )
