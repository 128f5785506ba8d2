"""Per-text token counts for a unigram tokenizer, computed without materialising the tokens."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from candlemill.llm.chunks import ChunkMemo, split_before_spaces
from candlemill.llm.frames import select_id_and_text
from candlemill.llm.ragged import Ragged, slice_batches
from candlemill.llm.vocabulary import read_vocabulary_file

# SentencePiece's space symbol, and the penalty subtracted from the lowest piece score for an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Count tokens with a Viterbi search that tracks only the best score and piece count at each position.

    Follows the unigram tokenizer rules. Score ties go to the path with the longer last piece. A character that is
    not itself a vocabulary piece can be treated as unknown. With ``byte_fallback`` it counts as one piece per UTF-8
    byte; otherwise consecutive unknown characters count as one piece.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool) -> None:
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 0))
        self._pieces.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self.stays_within_words = not any(" " in piece.lstrip(" ") for piece in scores)

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> UnigramCounter:
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        scores = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
            for i in normal_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def count(self, text: str) -> int:
        # Entry i describes the best path ending at character i. The extra entry at index -1 is the empty path.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(scores)
        last_unknown = None
        for end, (length, score, unknown_bytes) in self._matches(text):
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                if not unknown_bytes:
                    counts[end] = counts[end - length] + 1
                    continue
                counts[end] = counts[end - 1] + (
                    unknown_bytes if self._byte_fallback else last_unknown != end - 1
                )
                last_unknown = end
        return counts[len(text) - 1]

    def _matches(self, text: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return all piece and unknown-character matches, ordered by end position and then longest first."""
        matches = self._pieces.iter(text)
        if self._alphabet.issuperset(text):
            return matches
        unknown_matches = [
            (position, (1, self._unknown_score, len(character.encode())))
            for position, character in enumerate(text)
            if character not in self._alphabet
        ]
        return sorted([*matches, *unknown_matches], key=itemgetter(0))


def count_tokens(documents: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row of ``documents``.

    The SentencePiece model at ``model_path`` supplies the normalisation, the pieces and their scores. It is always
    read as a unigram vocabulary, so counts for a BPE model do not follow its merge rules. Scores are accumulated
    in double precision. Special-token strings are treated as plain text.

    A null or empty ``text`` has 0 tokens. Rows with a null or duplicate ``doc_id`` each get their own result.
    Other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        read_vocabulary_file(model_path)
    )
    return select_id_and_text(documents).mapInArrow(
        partial(_count_batches, model_file=model), "doc_id long, n_tokens long"
    )


def _count_batches(
    batches: Iterable[pa.RecordBatch], model_file: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = SentencePieceProcessor(model_proto=model_file.value)
    counter = UnigramCounter.of_model(model)
    count_word_tokens = ChunkMemo(
        lambda words: Ragged.of_lists([(counter.count(word),) for word in words])
    )
    for batch in slice_batches(batches, "text"):
        texts = [
            model.normalize(text).replace(SPACE_MARK, " ")
            for text in batch["text"].to_pylist()
        ]
        if counter.stays_within_words:
            # No piece crosses a word boundary, so each distinct word needs only one search.
            words, doc_offsets = split_before_spaces(
                Ragged.of_binary(pa.array(texts, pa.string()))
            )
            counts = count_word_tokens(words).merged(doc_offsets).sums()
        else:
            counts = np.fromiter(map(counter.count, texts), np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})
