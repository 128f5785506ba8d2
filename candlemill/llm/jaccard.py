"""An exact Jaccard self-join of documents on their word shingles, based on PPJoin+ (Xiao et al., 2008).

Shingles are sorted by ascending frequency. Two sets can only meet the threshold if their prefixes share a shingle, so:

1. Count shingles across the corpus and prune texts whose prefix contains only singletons, since they cannot match.
2. Build one set per remaining distinct text, sorted by shingle frequency among these sets.
3. Self-join the sets on their prefix shingles, applying the length filter and the positional filter.
4. Apply the suffix filter and verify each candidate pair once.

Shingles are compared by 56-bit hashes, so for two 1,000-word texts a collision inflates the overlap by one in about 1
of 10^11 pairs. Texts are identified by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.components import connected_components
from candlemill.llm.frames import (
    document_key,
    select_id_and_text,
    as_lookup_table,
    materialize_compacted,
    text_key,
)
from candlemill.llm.memory import limit_buffers, releases_memory
from candlemill.llm.ragged import slice_batches
from candlemill.llm.shingles import (
    BATCH_TEXT_BYTES,
    HASH_BITS,
    count_singletons,
    count_shingles,
    shingle_sets,
)
from candlemill.session import materialize

SUFFIX_FILTER_DEPTH = 2


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    A text that is null or has no words has an empty set and never matches. Every row gets a result, even if its
    ``doc_id`` is duplicated or null. Only ``doc_id`` and ``text`` are used for matching. The constructor eagerly reads
    the corpus and materializes the sorted token sets in the shared directory for the methods to reuse.
    """

    def __init__(
        self, documents: DataFrame, width: int = 5, threshold: float = 0.8
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        limit_buffers(documents.sparkSession)
        self._documents = documents
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = select_id_and_text(documents).withColumn("text_key", text_key())
        self._members = materialize(count_shingles(texts, width), "members")
        candidate_keys = materialize_compacted(
            self._texts_with_shared_prefix(texts, width), "linkable"
        )
        self._sets = _build_sorted_token_sets(
            texts.join(as_lookup_table(candidate_keys), "text_key", "left_semi"), width
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's minimum ``doc_id``)."""
        return self._grouped_members().select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping one row per group, the one with the smallest ``doc_id``, with all columns.

        A null ``doc_id`` sorts last. Documents without words are always kept.
        """
        is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
            F.col("text_key") == F.col("first.text_key")
        )
        duplicate_keys = (
            self._grouped_members()
            .where(F.col("n_shingles") > 0)
            .groupBy(F.struct("doc_id", "text_key").alias("identity"))
            .agg(F.count_if(is_first).alias("first_rows"))
            .where(F.col("first_rows") != 1)
        )
        rows = self._documents.select(
            F.struct("*").alias("row"), document_key().alias("identity")
        )
        duplicate_keys = materialize_compacted(duplicate_keys, "fates")
        unique_rows = rows.join(
            as_lookup_table(duplicate_keys), "identity", "left_anti"
        )
        tied_rows = rows.join(
            as_lookup_table(duplicate_keys.where(F.col("first_rows") > 1)),
            "identity",
            "left_semi",
        )
        return unique_rows.unionByName(
            tied_rows.groupBy("identity").agg(F.first("row").alias("row"))
        ).select("row.*")

    def copy_classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest ``doc_id`` among rows with identical text."""
        return self._members.join(as_lookup_table(self._classes()), "text_key").select(
            "doc_id", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct texts: ``class_a``, ``class_b`` (see ``copy_classes``) and ``jaccard``.

        Unlike ``groups``, the output is quadratic in the size of a near-duplicate group.
        """
        postings = self._postings()
        edges = self._verified(
            postings.alias("a").join(postings.alias("b"), self._may_link())
        )
        classes = (
            self._sets.select("set_id", "text_key")
            .join(self._classes(), "text_key")
            .drop("text_key")
        )
        classes = as_lookup_table(materialize_compacted(classes, "classes"))
        class_edges = edges.join(classes.toDF("a", "one"), "a").join(
            classes.toDF("b", "other"), "b"
        )
        pair_cols = F.least("one", "other").alias("class_a"), F.greatest(
            "one", "other"
        ).alias("class_b")
        return class_edges.select(*pair_cols, "jaccard")

    def _classes(self) -> DataFrame:
        return materialize_compacted(
            self._members.groupBy("text_key").agg(F.min("doc_id").alias("class_id")),
            "classes",
        )

    def _reaches(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the threshold, using integer arithmetic."""
        return (
            overlap * self._threshold.denominator
            >= (size_a + size_b - overlap) * self._threshold.numerator
        )

    def _texts_with_shared_prefix(self, texts: DataFrame, width: int) -> DataFrame:
        total_shingles = self._members.agg(F.sum("n_shingles")).first()[0] or 0
        shingle_counts = self._members.join(
            count_singletons(texts, width, total_shingles), ["batch", "seat"], "left"
        )
        n_shared = F.col("n_shingles") - F.coalesce("n_singletons", F.lit(0))
        is_candidate = (n_shared > 0) & self._reaches(
            n_shared, F.col("n_shingles"), n_shared
        )
        return shingle_counts.where(is_candidate).select("text_key").distinct()

    def _postings(self) -> DataFrame:
        """Return one row per shared ``token`` in each set's prefix. ``rest`` counts that token and all after it."""
        min_overlap = F.expr(
            f"(size * {self._threshold.numerator} - 1) div {self._threshold.denominator} + 1"
        )
        prefix = F.slice(
            "tokens",
            1,
            F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0)).cast("int"),
        )
        prefixes = self._sets.select(
            "set_id", "size", F.size("tokens").alias("shared"), prefix.alias("prefix")
        )
        exploded = prefixes.select(
            "set_id",
            "size",
            "shared",
            F.posexplode("prefix").alias("position", "token"),
        )
        suffix_length = (F.col("shared") - F.col("position")).cast("long")
        return exploded.select("token", "set_id", "size", suffix_length.alias("rest"))

    def _in_index_prefix(self, side: str) -> Column:
        """Check the roughly half-length index prefix, where a match's smaller set must have the first common token."""
        return self._reaches(
            F.col(f"{side}.rest"), F.col(f"{side}.size"), F.col(f"{side}.size")
        )

    def _passes_filters(self) -> Column:
        """Apply the length filter and the positional filter, which bounds the overlap by the shorter suffix."""
        sizes = F.col("a.size"), F.col("b.size")
        return self._reaches(F.least(*sizes), *sizes) & self._reaches(
            F.least("a.rest", "b.rest"), *sizes
        )

    def _may_link(self) -> Column:
        a_is_smaller = F.struct("a.size", "a.set_id") < F.struct("b.size", "b.set_id")
        same_token = F.col("a.token") == F.col("b.token")
        return (
            same_token
            & a_is_smaller
            & self._in_index_prefix("a")
            & self._passes_filters()
        )

    def _components(self) -> DataFrame:
        """Compute the connected components without enumerating all pairs within a near-duplicate group.

        Each set is first compared with one hub per prefix token, which finds most of the connectivity in linear time.
        The full join then runs only between sets that are not yet connected, so no edge between components is missed.
        """
        postings = self._postings()
        # Use the set with the largest suffix fraction as the hub: it tolerates the most mismatches.
        hub_score = F.struct(F.col("rest") / F.col("size"), "set_id")
        hubs = postings.groupBy("token").agg(
            F.max_by(F.struct("set_id", "size", "rest"), hub_score).alias("hub")
        )
        hubs = as_lookup_table(
            materialize_compacted(hubs.select("token", "hub.*"), "hubs")
        )
        hub_candidates = (
            postings.alias("a")
            .join(hubs.alias("b"), "token")
            .where("a.set_id != b.set_id")
        )
        hub_edges = materialize_compacted(
            self._verified(hub_candidates.where(self._passes_filters())), "links"
        )
        hub_components = connected_components(hub_edges)
        cross_edges = materialize_compacted(
            self._verified(self._matches_across(postings, hub_components)), "links"
        )
        if cross_edges.isEmpty():
            return hub_components
        return connected_components(cross_edges.select("a", "b").union(hub_components))

    def _matches_across(self, postings: DataFrame, components: DataFrame) -> DataFrame:
        """Run the prefix join across components, pairing the components first to skip pairs within a component."""
        labelled = postings.join(
            as_lookup_table(components.withColumnRenamed("node", "set_id")),
            "set_id",
            "left",
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
        # Compute best-case bounds over each component's sets so the filters can prune whole components.
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        max_partner_size = F.expr(
            f"rest * {numerator + denominator} div {numerator} - size"
        )
        bounds = labelled.groupBy("token", "component").agg(
            F.min("size").alias("least_size"),
            F.max(max_partner_size).alias("largest_partner"),
            F.bool_or(max_partner_size >= F.col("size")).alias("is_indexed"),
        )
        bounds = materialize_compacted(bounds, "bounds")
        component_pairs = (
            bounds.where("is_indexed")
            .alias("x")
            .join(bounds.alias("y"), "token")
            .where("x.component != y.component")
            .where(
                "x.least_size <= y.largest_partner AND y.least_size <= x.largest_partner"
            )
            .select("token", "x.component", F.col("y.component").alias("partner"))
        )
        paired = labelled.join(
            as_lookup_table(materialize_compacted(component_pairs, "meetings")),
            ["token", "component"],
        )
        in_partner_component = F.col("partner") == F.col("b.component")
        return paired.alias("a").join(
            labelled.alias("b"), self._may_link() & in_partner_component
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return verified edges (``a``, ``b``, ``jaccard``), counting overlap from each pair's first common token."""
        left, right = (F.struct(f"{side}.set_id", f"{side}.rest") for side in "ab")
        pairs = (
            candidates.select(
                F.least(left, right).alias("one"),
                F.greatest(left, right).alias("other"),
            )
            .groupBy(F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b"))
            .agg(F.max("one.rest").alias("rest_a"), F.max("other.rest").alias("rest_b"))
        )
        for side in "ab":
            sets = self._sets.select(
                F.col("set_id").alias(side),
                F.col("size").alias(f"size_{side}"),
                "tokens",
            )
            length = F.col(f"rest_{side}").cast("int")
            pairs = (
                pairs.join(sets, side)
                .withColumn(f"suffix_{side}", F.slice("tokens", -length, length))
                .drop("tokens")
            )
        return pairs.mapInArrow(
            partial(_verify_candidates, threshold=self._threshold),
            "a long, b long, jaccard double",
        )

    def _grouped_members(self) -> DataFrame:
        """Return each member with its group's representative in the ``first`` column."""
        components = self._components().join(
            self._sets, F.col("node") == F.col("set_id")
        )
        components = materialize_compacted(
            components.select("text_key", "component"), "components"
        )
        member_key = F.struct(
            F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_key"
        )
        members = self._members.join(as_lookup_table(components), "text_key", "left")
        group_key = F.when(
            F.col("n_shingles") > 0,
            F.coalesce(F.col("component").cast("string"), "text_key"),
        )
        members = members.withColumn("group", group_key)
        representatives = (
            members.where(F.col("group").isNotNull())
            .groupBy("group")
            .agg(F.min(member_key).alias("first"), F.count("*").alias("n_rows"))
            .where(F.col("n_rows") > 1)
        )
        grouped = members.join(
            as_lookup_table(materialize_compacted(representatives, "firsts")),
            "group",
            "left",
        )
        return grouped.withColumn("first", F.coalesce("first", member_key))


def _build_sorted_token_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``set_id``, ``text_key``, ``size`` and ascending ``tokens`` for each distinct text.

    A token is a shingle hash with its log frequency in the high bits, so the rarest sort first. Shingles unique to one
    set would sort before all others and can never match, so they count towards ``size`` but are not in ``tokens``.
    """
    hashed = texts.mapInArrow(
        partial(_hash_distinct_texts, width=width),
        "text_key string, shingles array<long>",
    )
    distinct = hashed.dropDuplicates(["text_key"])
    sets = materialize_compacted(
        distinct.withColumn("set_id", F.monotonically_increasing_id()), "sets"
    )
    entries = sets.select("set_id", F.explode("shingles").alias("shingle"))
    counts = materialize_compacted(
        entries.groupBy("shingle").count().where(F.col("count") > 1), "frequencies"
    )
    log_frequency = F.least(
        F.round(4 * F.log2("count")).cast("long"), F.lit((1 << 63 - HASH_BITS) - 1)
    )
    token = F.shiftleft(log_frequency, HASH_BITS) + F.col("shingle")
    tokens = (
        entries.join(as_lookup_table(counts), "shingle")
        .groupBy("set_id")
        .agg(F.collect_list(token).alias("tokens"))
    )
    set_metadata = sets.select(
        "set_id", "text_key", F.size("shingles").cast("long").alias("size")
    )
    sorted_sets = set_metadata.join(tokens, "set_id").withColumn(
        "tokens", F.sort_array("tokens")
    )
    return materialize_compacted(sorted_sets, "ordered")


@releases_memory
def _hash_distinct_texts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", BATCH_TEXT_BYTES):
        batch = batch.take(
            np.unique(batch["text_key"].dictionary_encode().indices, return_index=True)[
                1
            ]
        )
        shingles = shingle_sets(batch["text"], width).to_lists(pa.int64())
        yield pa.record_batch({"text_key": batch["text_key"], "shingles": shingles})


@releases_memory
def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size_sums = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
        min_overlaps = -(
            -size_sums
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        overlaps = np.zeros(len(batch), np.int64)
        for i, (suffix_a, suffix_b) in enumerate(
            zip(batch["suffix_a"], batch["suffix_b"])
        ):
            left = suffix_a.values.to_numpy()
            right = suffix_b.values.to_numpy()
            if overlap_bound(left, right, SUFFIX_FILTER_DEPTH) >= min_overlaps[i]:
                overlaps[i] = len(np.intersect1d(left, right, assume_unique=True))
        scored = pa.record_batch(
            {
                "a": batch["a"],
                "b": batch["b"],
                "jaccard": overlaps / (size_sums - overlaps),
            }
        )
        yield scored.filter(overlaps >= min_overlaps)


def overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Upper-bound the overlap of two sorted sets (suffix filter): split at a pivot and sum the shorter lengths."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    middle = len(left) // 2
    split = int(right.searchsorted(left[middle]))
    has_pivot = int(split < len(right) and right[split] == left[middle])
    bound_below_pivot = overlap_bound(left[:middle], right[:split], depth - 1)
    return (
        bound_below_pivot
        + has_pivot
        + overlap_bound(left[middle + 1 :], right[split + has_pivot :], depth - 1)
    )
