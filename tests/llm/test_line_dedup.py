"""Tests for line deduplication against a brute-force scan of every run of lines in every document."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm.line_dedup import (
    remove_repeated_runs,
    find_minimal_windows,
    winnow_lines,
)
from candlemill.llm.queries import line_dedup
from tests.llm.texts import LONG_TEXT, multiset


def brute_force_line_dedup(rows, min_lines=3, min_words=50):
    """Remove duplicate runs of lines by brute force. Texts must have no blank lines.

    Checking runs of up to twice ``min_lines`` is enough, since they cover all longer runs.
    """
    first_end_by_run = {}
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, min(start + 2 * min_lines, len(lines)) + 1):
                run = tuple(line.strip() for line in lines[start:stop])
                meets_min_length = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_min_length and first_end_by_run.setdefault(
                    run, (doc_id, stop)
                ) <= (doc_id, start):
                    removed.update(range(start, stop))
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), len(removed)


def test_sample_matches_brute_force(spark, sample, sample_documents):
    expected = list(
        brute_force_line_dedup(
            (document["doc_id"], document["text"]) for document in sample_documents
        )
    )
    assert multiset(line_dedup(spark, sample)) == multiset(
        (*row, len(row[1])) for row in expected
    )
    assert 0 < sum(n_removed > 0 for *_, n_removed in expected) < len(expected) / 2


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 6), (5, 9)])
def test_heavily_duplicated_lines_match_brute_force(table, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        " ".join([letter] * n_words)
        for letter, n_words in zip("abcdefg", (1, 1, 1, 2, 3, 5, 9))
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(1, 25)))) for n in range(60)
    ]
    cleaned = remove_repeated_runs(table(rows), min_lines, min_words)
    assert multiset(cleaned) == multiset(
        brute_force_line_dedup(rows, min_lines, min_words)
    )


def test_edge_case_rows(table, either_join):
    rows = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "\n\n\n\n\n\n\n", "\n\n\n\n\n\n\n", 0),
        (4, "a\nb\nc", "a\nb\nc", 0),
        (4, "a\nb\nc", "a\nb\nc", 0),
        (5, "new\n a\r\n\nb\nc\t\n\nend", "new\n\nend", 4),
        (5, "a\nb\nshort runs stay", "a\nb\nshort runs stay", 0),
        (6, "x\n" * 999 + "x", "x\nx\nx", 997),
        (7, LONG_TEXT, LONG_TEXT, 0),
        (8, f"intro\n{LONG_TEXT}", "intro", 1),
        (None, "a\nb\nc", "", 3),
    ]
    cleaned = remove_repeated_runs(
        table([row[:2] for row in rows], extra="lines_removed row identity windows")
    )
    assert multiset(cleaned) == multiset(
        (doc_id, *result, "row", "identity", "windows") for doc_id, _, *result in rows
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_runs(table([])).collect() == []


def test_winnowing_covers_every_window_with_expected_density():
    fingerprints = winnow_lines(
        "\n".join(map(str, range(2000))), min_lines=9, min_words=50
    )
    assert sorted(
        window["first"] for entry in fingerprints for window in entry["windows"]
    ) == list(range(1992))
    assert len(fingerprints) == pytest.approx(2000 * 2 / (9 + 1), rel=0.15)


@given(st.lists(st.integers(1, 9), max_size=10), st.integers(1, 5), st.integers(1, 12))
def test_windows_cover_every_run_meeting_min_length(word_counts, min_lines, min_words):
    windows = list(find_minimal_windows(word_counts, min_lines, min_words))
    for start in range(len(word_counts)):
        for stop in range(start + 1, len(word_counts) + 1):
            covered = {
                line
                for window in windows
                if start <= window.start and window.stop <= stop
                for line in window
            }
            meets_min_length = (
                stop - start >= min_lines or sum(word_counts[start:stop]) >= min_words
            )
            assert covered == (set(range(start, stop)) if meets_min_length else set())
