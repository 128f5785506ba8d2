"""Tests for language identification: held-out accuracy and rejection rules."""

import zlib
from itertools import groupby, islice

import pytest
from pyspark.sql import functions as F

from candlemill.llm.language import LanguageModel, _bottom_k_hashes
from candlemill.llm.queries import language_id, read_table
from tests.llm.texts import multiset

COLUMNS = {"text": "string", "lang": "string"}
# Synthetic test sentences.
LABELLED = [
    (
        "The weather was lovely, and the children played outside through the whole afternoon.",
        "en",
    ),
    (
        "Das Wetter war herrlich, und die Kinder spielten den ganzen Nachmittag draußen.",
        "de",
    ),
    ("Погода была прекрасной, и дети весь день играли на улице.", "ru"),
    ("天気がとても良かったので、子供たちは午後ずっと外で遊んでいました。", "ja"),
]


def test_identifies_held_out_sample_documents(spark, sample, sample_documents):
    labels = {document["doc_id"]: document["lang"] for document in sample_documents}
    rows = language_id(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, snapshots, tmp_path):
    folder = str(snapshots / "sf0.001")
    corrupted_label = F.when(F.expr("crc32(string(doc_id)) % 3 = 1"), "xx").otherwise(
        F.col("lang")
    )
    relabelled = read_table(spark, folder, "documents").withColumn(
        "lang", corrupted_label
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert multiset(language_id(spark, str(tmp_path))) == multiset(
        language_id(spark, folder)
    )


def test_edge_case_rows(table):
    ignored_rows = [(None, "fr"), ("123", "es"), ("no label", None), *LABELLED]
    model = LanguageModel.fit(
        table([*LABELLED, *ignored_rows], extra="draw word count n", **COLUMNS)
    )
    assert model == LanguageModel.fit(table(LABELLED, **COLUMNS))
    rows = [
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 = 15 ́", "und", True),
        ("THE CHILDREN!! PLAYED OUTSIDE", "en", False),
        ("die Kinder spielten " * 100_000, "de", False),
        ("дети играли на улице", "ru", False),
        ("子供たちは午後ずっと外で", "ja", False),
        ("q", "de", True),
        ("q", "de", True),
    ]
    predictions = model.identify(
        table([row[:1] for row in rows], extra="score row guess", text="string")
    )
    assert predictions.columns == [
        "text",
        "score",
        "row",
        "guess",
        "lang_pred",
        "rejected",
    ]
    assert multiset(predictions.select("text", "lang_pred", "rejected")) == multiset(
        rows
    )


def test_single_language_and_empty_training_sets(table):
    texts = table(LABELLED[:3:2], **COLUMNS)
    predictions = LanguageModel.fit(table(LABELLED[:1], **COLUMNS)).identify(texts)
    assert multiset(predictions.drop("text", "score")) == {
        ("en", "en", False): 1,
        ("ru", "en", True): 1,
    }
    empty_model = LanguageModel.fit(table([], **COLUMNS))
    assert multiset(
        empty_model.identify(texts).select("lang_pred", "score", "rejected")
    ) == {("und", 0.0, True): 2}
    assert empty_model.identify(table([], **COLUMNS)).collect() == []


@pytest.mark.parametrize("sample_size", [1, 1500])
def test_bottom_k_selects_lowest_hashes_per_language_under_skew(spark, sample_size):
    lang = F.when(F.col("id") < 3, "rare").otherwise("hot")
    hashes = spark.range(30_000).select(
        lang.alias("lang"), F.xxhash64("id").alias("draw")
    )
    by_language = groupby(sorted(hashes.collect()), lambda row: row.lang)
    expected = [row for _, rows in by_language for row in islice(rows, sample_size)]
    assert multiset(_bottom_k_hashes(hashes.union(hashes), sample_size)) == multiset(
        expected
    )


def test_fit_limits_sample_size_and_label_cardinality(table):
    model = LanguageModel.fit(
        table([(word, "en") for word in ("one", "two", "six", "ten")], **COLUMNS),
        sample_size=2,
    )
    assert len(model.dictionaries["en"].split()) == 2
    with pytest.raises(ValueError, match="different values"):
        LanguageModel.fit(table([("text", f"label{i}") for i in range(300)], **COLUMNS))
