"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.components import connected_components
from candlemill.llm.definitions import JACCARD_GROUPS_SQL
from candlemill.llm.jaccard import JaccardJoin, overlap_bound
from candlemill.llm.queries import jaccard_groups
from tests.llm.texts import LONG_TEXT, multiset, random_words


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, width, threshold):
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text, width))
    ]
    scored_pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, float(score))
        for a, b, score in scored_pairs
        if score >= Fraction(str(threshold))
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicates(seed):
    """Generate clusters of near-duplicate texts by editing, truncating or extending random earlier variants."""
    rng, texts = random.Random(seed), []
    for length in (4, 9, 14, 30, 60, 60, 100, 150):
        variants = [random_words(rng, length)]
        for _ in range(45):
            words = rng.choice(variants)[rng.randrange(3) :] + random_words(
                rng, rng.randrange(3)
            )
            if words and rng.random() < 0.7:
                words[rng.randrange(len(words))] = rng.choice("xyz")
            variants.append(words)
        texts += [" ".join(words) for words in rng.sample(variants, 35)]
    rng.shuffle(texts)
    return texts


def test_sample_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    assert multiset(jaccard_groups(spark, sample)) == multiset(
        connection.sql(JACCARD_GROUPS_SQL).fetchall()
    )


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (2, 0.9), (3, 0.55)])
def test_finds_all_similar_pairs_near_threshold(table, width, threshold):
    texts = generate_near_duplicates(seed=width)
    pairs = brute_force_similar_pairs(texts, width, threshold)
    component_ids = label_connected_components(range(len(texts)), pairs)
    join = JaccardJoin(table(enumerate(texts)).repartition(5), width, threshold)
    expected_groups = [
        (n, len(shingles(text, width)), component_ids[n])
        for n, text in enumerate(texts)
    ]
    assert multiset(join.groups()) == multiset(expected_groups)
    assert multiset(join.copy_classes()) == multiset(
        (n, texts.index(text)) for n, text in enumerate(texts)
    )
    canonical_ids = {texts.index(text) for text in texts}
    assert multiset(join.pairs()) == multiset(
        pair for pair in pairs if canonical_ids.issuperset(pair[:2])
    )


def test_edge_case_rows(table, either_join):
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (3, " \t\n", 0, 3),
        (4, "Two words", 1, 4),
        (4, "Two words", 1, 4),
        (5, "two\x0bWORDS ", 1, 4),
        (None, "two words", 1, 4),
        (6, "É b", 1, 6),
        (7, "é b", 1, 7),
        (8, "é b", 1, 8),
        (9, "a b c d e f g h", 4, 9),
        (10, "a b c d e f g h i", 5, 9),
        (10, "shares only its id", 1, 10),
        (11, LONG_TEXT, 9973, 11),
        (12, f"{LONG_TEXT} and more", 9975, 11),
        (None, "no id at all", 1, None),
    ]
    documents = table(
        [row[:2] for row in rows], extra="text_key n_shingles identity row batch first"
    )
    join = JaccardJoin(documents)
    assert multiset(join.groups()) == multiset(
        (doc_id, *result) for doc_id, _, *result in rows
    )
    deduplicated = join.deduplicated()
    assert deduplicated.columns == documents.columns
    expected_ids = [1, 2, 3, 3, 4, 6, 7, 8, 9, 10, 11, None]
    assert multiset(deduplicated.select("doc_id", "row")) == multiset(
        (doc_id, "row") for doc_id in expected_ids
    )


def test_candidate_count_is_linear_for_large_near_duplicate_cluster(table, monkeypatch):
    rng = random.Random(0)
    base_text = " ".join(random_words(rng, 80))
    pair_counts, verify = [], JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, df: pair_counts.append(df.count()) or verify(join, df),
    )
    groups = JaccardJoin(
        table((n, f"{base_text} tail{n}") for n in range(3000))
    ).groups()
    assert multiset(groups.select("component_id")) == {(0,): 3000}
    assert sum(pair_counts) < 20 * 3000


def test_empty_input_returns_no_rows(table):
    join = JaccardJoin(table([]))
    assert (
        join.groups().collect()
        == join.pairs().collect()
        == join.deduplicated().collect()
        == []
    )


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 6))
def test_suffix_filter_never_underestimates_overlap(left, right, depth):
    bound = overlap_bound(np.array(sorted(left)), np.array(sorted(right)), depth)
    assert len(left & right) <= bound <= min(len(left), len(right))
    assert depth < 6 or bound == len(left & right)


def test_connected_components_on_long_chain_and_star_with_max_id_hub(table):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (999, 500),
    ]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(connected_components(table(edges, a="long", b="long")).collect())
        == expected
    )
