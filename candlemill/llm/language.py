"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.frames import as_lookup_table, materialize_compacted, sanitize_text
from candlemill.llm.memory import limit_buffers

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_WORD_CHARS = 32
# Compression chunk size. In larger chunks, back-references within the text would outweigh dictionary matches.
PIECE_BYTES = 4096

_LETTERS = r"\p{L}\p{M}"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A string of frequent words for each language. The most frequent come last, where matches encode most cheaply."""

    dictionaries: dict[str, str]

    @classmethod
    def fit(
        cls,
        training_data: DataFrame,
        sample_size: int = 1000,
        dictionary_chars: int = 1 << 16,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, sampling up to ``sample_size`` distinct texts per language by hash.

        Rows with a null ``lang`` or no letters are skipped, and duplicates count once. At most MAX_LANGUAGES times
        ``dictionary_chars`` characters are collected to the driver and later broadcast. Raises ``ValueError`` if there
        are more than MAX_LANGUAGES languages.
        """
        limit_buffers(training_data.sparkSession)
        texts = training_data.select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        texts = texts.where(F.col("lang").isNotNull() & _has_letter()).withColumn(
            "draw", F.xxhash64("text")
        )
        sample = _bottom_k_hashes(texts, sample_size)

        lang_window = Window.partitionBy("lang")
        words = F.regexp_extract_all(
            F.lower("text"), F.lit(f"[{_LETTERS}]{{1,{MAX_WORD_CHARS}}}"), 0
        )
        cumulative_chars = F.sum(F.length("word") + 1).over(
            lang_window.orderBy(F.desc("count"), F.xxhash64("word"))
        )
        vocabulary = (
            texts.join(as_lookup_table(sample), ["lang", "draw"], "left_semi")
            .distinct()
            .select("lang", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("lang", "word")
            .count()
            .withColumn("chars", cumulative_chars)
            .where(F.col("chars") <= dictionary_chars)
        )
        rarest_first = F.sort_array(
            F.collect_list(F.struct("chars", "word")), asc=False
        )["word"]
        return cls(
            dict(
                sorted(
                    vocabulary.groupBy("lang")
                    .agg(F.array_join(rarest_first, " "))
                    .collect()
                )
            )
        )

    def identify(self, documents: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` to every row, based only on its full ``text``.

        ``lang_pred`` is the language with the smallest compressed size, with ties broken by code point order. ``score``
        is the margin, from 0 to 1: the fraction of bytes saved relative to the runner-up. A single-language model uses
        compression without a dictionary as the runner-up. A row is ``rejected`` if the margin is below ``min_margin``.

        If the text is null or has no letters, or the model is empty, the row gets ``und``, scores 0 and is rejected.
        Existing columns with the three output names are overwritten; all others are preserved.
        """
        limit_buffers(documents.sparkSession)
        dictionaries = documents.sparkSession.sparkContext.broadcast(self.dictionaries)

        @F.arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = CompressionClassifier(dictionaries.value)
            for texts in batches:
                yield pa.array(
                    [classifier.guess(text.as_py()) for text in texts], _PREDICTION_TYPE
                )

        normalized = F.when(
            _has_letter(),
            F.regexp_replace(F.lower(sanitize_text("text")), f"[^{_LETTERS}]+", " "),
        )
        # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and evaluate it twice.
        scored = documents.select(
            F.struct("*").alias("row"),
            predict.asNondeterministic()(normalized).alias("guess"),
        )
        output_row = (
            F.col("row")
            .withField("lang_pred", F.coalesce("guess.lang_pred", F.lit(UNDETERMINED)))
            .withField("score", F.col("guess.score"))
            .withField(
                "rejected",
                F.col("guess.lang_pred").isNull() | (F.col("guess.score") < min_margin),
            )
        )
        return scored.select(output_row.alias("row")).select("row.*")


class CompressionClassifier:
    """Classifies text with one zstandard compressor per language, using its words as a raw-content dictionary."""

    def __init__(self, dictionaries: dict[str, str]) -> None:
        self._compressors = {
            language: _build_compressor(words)
            for language, words in dictionaries.items()
        }
        self._unprimed = _build_compressor("")

    def guess(self, text: str | None) -> tuple[str | None, float]:
        """Return the predicted language and its margin for normalized, lowercase text."""
        if text is None or not self._compressors:
            return None, 0.0
        data = _encode_wide_chars(text)
        chunks = [
            data[start : start + PIECE_BYTES]
            for start in range(0, len(data), PIECE_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(chunk)) for chunk in chunks)

        (best_size, language), *others = sorted(
            (compressed_size(c), lang) for lang, c in self._compressors.items()
        )
        runner_up_size = others[0][0] if others else compressed_size(self._unprimed)
        return language, max(0.0, 1 - best_size / runner_up_size)


def _bottom_k_hashes(texts: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` smallest distinct hashes (``draw``) for each ``lang``."""
    hashes = materialize_compacted(texts.select("lang", "draw").distinct(), "draws")
    lang_counts = materialize_compacted(hashes.groupBy("lang").count(), "languages")
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    # Hashes are uniformly distributed, so estimate each rank from the value to prune most rows before sorting.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = hashes.join(F.broadcast(lang_counts), "lang").where(
        expected_rank <= 2 * sample_size + 100
    )
    ranked = candidates.withColumn(
        "rank", F.rank().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return materialize_compacted(
        ranked.where(F.col("rank") <= sample_size).select("lang", "draw"), "sample"
    )


def _has_letter() -> Column:
    return sanitize_text("text").rlike(r"\p{L}")


def _encode_wide_chars(words: str) -> bytes:
    """Encode as UTF-16 so that even three-letter matches save bytes and short texts differ in compressed size."""
    return f" {words.strip()} ".encode("utf-16-le")


def _build_compressor(words: str) -> zstandard.ZstdCompressor:
    content = _encode_wide_chars(words)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=PIECE_BYTES,
        dict_size=len(content),
        min_match=6,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
