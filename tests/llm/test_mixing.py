"""Tests for source mixing: target sizes, deviation from the targets, and nested budgets."""

import re
from collections import Counter

import pytest

from candlemill.llm.mixing import SourceMixer, assign_cyclic_weights
from candlemill.llm.queries import source_mix, plan_standard_mix
from tests.llm.texts import LONG_TEXT, multiset

COLUMNS = {"doc_id": "long", "text": "string", "source": "string"}


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in shares if shares[name] > 3 * sizes[name]
            ]
        ):
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_is_standard_mix(selection, rows):
    doc_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    assert multiset(
        (row.doc_id, row.size, row.source) for row in selection
    ) == multiset(doc_sizes)
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in expected_targets(source_sizes).items():
        source_rows = [row for row in selection if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sample_mix_approximates_targets_and_is_deterministic(
    spark, sample, sample_documents
):
    selection = source_mix(spark, sample).collect()
    assert_is_standard_mix(
        selection,
        [[document[name] for name in COLUMNS] for document in sample_documents],
    )
    assert multiset(source_mix(spark, sample)) == multiset(selection)


def test_mix_handles_edge_case_rows_and_cascading_source_caps(table, either_join):
    rows = [
        *((n, "w " * (n % 7), "hot") for n in range(100, 20_100)),
        *((n, "w " * 600, "Z") for n in range(10)),
        (10, "w " * 30, None),
        (11, None, "empty"),
        (12, "", "empty"),
        (13, "no break\x0bbut tab", ""),
        (None, "w " * 3000, "é"),
        (14, "twin", "😀"),
        (14, "twin", "😀"),
        (15, "w " * 9000, "￮"),
    ]
    documents = table(
        rows, extra="size draw row source_key threshold copies", **COLUMNS
    )
    mixer = SourceMixer(documents)
    plan = plan_standard_mix(mixer)
    selection = mixer.selection(plan).collect()
    assert_is_standard_mix(selection, rows)
    mixed_df = mixer.mixed(plan)
    assert mixed_df.columns == documents.columns
    expected = [(row.doc_id, "draw") for row in selection for _ in range(row.copies)]
    assert multiset(mixed_df.select("doc_id", "draw")) == multiset(expected)


def test_smaller_budget_selects_subset_and_unweighted_sources_are_excluded(table):
    rows = [
        *((n, "w " * (1 + n % 5), "abc"[n % 3]) for n in range(900)),
        (900, LONG_TEXT, "c"),
    ]
    mixer = SourceMixer(table(rows, **COLUMNS))
    weights = table(
        [("a", 1.0), ("b", 3.0), ("absent", 9.0)], source="string", weight="double"
    )
    small, large, full = (
        multiset(mixer.mixed(mixer.plan(weights, share))) for share in (0.001, 0.003, 1)
    )
    assert Counter() < small < large < full
    assert full == {row: 3 for row in rows if row[2] != "c"}


def test_empty_table_returns_no_rows(table):
    mixer = SourceMixer(table([], **COLUMNS))
    plan = plan_standard_mix(mixer)
    assert mixer.selection(plan).collect() == mixer.mixed(plan).collect() == []


def test_weights_cycle_across_range_partitions(spark, table):
    names = sorted(f"site{n}" for n in range(500))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights = assign_cyclic_weights(
            table([(name,) for name in [None, *names[::-1]]], source="string"),
            (1, 2, 3),
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert dict(weights.collect()) == {
        name: index % 3 + 1 for index, name in enumerate([*names, None])
    }
