"""Sample the sources of a corpus to target weights using hash thresholds, without sorting the documents.

Each source is repeated for a whole number of *epochs*, and documents whose hash is below the source's *threshold* are
sampled once more. Hashes are independent of the targets, so a smaller budget always yields a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.frames import (
    as_lookup_table,
    sanitize_text,
    with_exclusive_prefix_sum,
)
from candlemill.llm.memory import limit_buffers
from candlemill.operators.frames import union_all
from candlemill.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12


class SourceMixer:
    """Computes document sizes once and reuses them to plan and sample any number of mixes.

    A document's ``size`` is its word count, 0 for a null or empty text. A null ``source`` is treated as its own source.
    The sampling hash covers only ``seed``, ``doc_id`` and ``text``, so results are deterministic and rows with the same
    ``doc_id`` and ``text`` are sampled together. Other columns do not affect sampling.
    """

    def __init__(self, documents: DataFrame, seed: int = 0) -> None:
        limit_buffers(documents.sparkSession)
        self._documents = documents
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS
        ).alias("draw")
        size = (
            F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._sizes = materialize(
            documents.select("doc_id", "source", _source_key(), size, self._draw),
            "sizes",
        )
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self.sources = materialize(source_sizes, "sources")

    def plan(
        self, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
    ) -> DataFrame:
        """Compute ``source_size``, ``target``, ``epochs`` and ``threshold`` for each source.

        The word budget, ``share`` times the corpus size, is split in proportion to the ``weight`` of each ``source`` in
        ``weights``; sources without a positive weight get a target of 0. Targets are capped at ``max_epochs`` times the
        source size, and the excess is redistributed by weight to the other sources, up to their caps. The sampled word
        count is within half a document of the target.
        """
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )
        weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = self.sources.select("*", _source_key()).join(
            weights, "source_key", "left"
        )
        sources = materialize(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "weights"
        )
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = _with_targets(sources, share, max_epochs).withColumn("epochs", epochs)
        remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
        remainders = targets.select("source_key", remaining_words.alias("open"))
        return materialize(
            targets.join(self._thresholds(remainders), "source_key"), "mix"
        )

    def selection(self, plan: DataFrame) -> DataFrame:
        """Return the sampling result for every row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``source`` and
        ``copies``.
        """
        planned = self._sizes.join(
            as_lookup_table(plan.drop("source")), "source_key"
        ).withColumn("copies", _copy_count())
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return planned.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def mixed(self, plan: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of a document and all columns preserved."""
        rows = self._documents.select(
            F.struct("*").alias("row"), _source_key(), self._draw
        )
        planned = rows.join(as_lookup_table(plan.drop("source")), "source_key")
        return planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
        ).select("row.*")

    def _thresholds(self, remainders: DataFrame) -> DataFrame:
        """Find the hash threshold that fills each source's remaining word budget (``open``).

        A histogram over the leading hash bits locates the bucket where the cumulative word count reaches the budget.
        Only that bucket is split on the next bits, repeating until it contains a single hash. That hash is included if
        it brings the total closer to the budget.
        """
        results = [
            remainders.where(F.col("open") <= 0).select(
                "source_key", F.lit(0).cast("long").alias("threshold")
            )
        ]
        boundaries = remainders.where(F.col("open") > 0).withColumn(
            "bucket", F.lit(0).cast("long")
        )
        for low_bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            if boundaries.isEmpty():
                break
            refined = materialize(self._refined(boundaries, low_bits), "boundaries")
            has_single_hash = F.col("least") == F.col("greatest")
            threshold = F.col("least") + (2 * F.col("open") >= F.col("words")).cast(
                "long"
            )
            results.append(
                refined.where(has_single_hash).select(
                    "source_key", threshold.alias("threshold")
                )
            )
            boundaries = refined.where(~has_single_hash).select(
                "source_key", "open", "bucket"
            )
        return union_all(results)

    def _refined(self, boundaries: DataFrame, low_bits: int) -> DataFrame:
        bucketed = self._sizes.withColumn(
            "bucket", F.shiftright("draw", low_bits + BUCKET_BITS)
        )
        histogram = (
            bucketed.join(as_lookup_table(boundaries), ["source_key", "bucket"])
            .groupBy(
                "source_key", "open", F.shiftright("draw", low_bits).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
            )
        )
        # Window partitions stay small: each source has at most 2 ** BUCKET_BITS buckets.
        cumulative_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("bucket")
        )
        remainders = histogram.withColumn(
            "open", F.col("open") - (cumulative_words - F.col("words"))
        )
        return remainders.where((F.col("open") > 0) & (F.col("open") <= F.col("words")))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct ``sources``, sorted by code point with nulls last."""
    ranked = with_exclusive_prefix_sum(
        sources.select("source"), [F.col("source").asc_nulls_last()], F.lit(1), "rank"
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def _source_key() -> Column:
    """Return a fixed-width, null-safe join key for ``source``."""
    return F.coalesce(F.md5(F.col("source").cast("string")), F.lit("")).alias(
        "source_key"
    )


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    capacity = F.col("source_size") * max_epochs
    words, weight = 0.0, 1.0
    while True:
        is_capped = F.col("weight") * words / weight > capacity
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words / weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words / weight, capacity.cast("double")),
            )
        words, weight = remaining_words, uncapped_weight
