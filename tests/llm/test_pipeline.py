"""End-to-end tests for the corpus pipeline stages."""

from hashlib import sha256

import pytest

import corpus_pipeline
from candlemill.llm.queries import read_table
from candlemill.session import materialize
from tests.llm.texts import LONG_TEXT, multiset

COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def test_each_stage_produces_expected_output(spark, snapshots, table, tmp_path):
    documents = read_table(spark, str(snapshots / "sf0.001"), "documents")
    original = (
        documents.where("lang = 'en' AND size(split(text, '\n')) > 5")
        .orderBy("doc_id")
        .first()
    )
    words = original.text.split()[::-1]
    texts = {
        1001: None,
        1002: "12345",
        1003: original.text,
        1004: " ".join(words[:40]),
        1005: " ".join(words[:41]),
        1006: " ".join(words[50:90]) + "\n" + original.text,
    }
    injected = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    df = documents.unionByName(
        table([*injected, injected[3]], extra="score size", **COLUMNS),
        allowMissingColumns=True,
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")

    results = []
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, str(tmp_path)), name)
        results.append(df.collect())
        assert name == "byte_bpe" or df.dtypes == documents.dtypes
    identified, trimmed, deduplicated, mixed, encoded = results

    def get_injected_ids(rows):
        return sorted(row.doc_id for row in rows if row.doc_id > 1000)

    assert (
        get_injected_ids(identified) == [1003, 1004, 1004, 1005, 1006]
        and len(identified) > 200
    )
    assert get_injected_ids(trimmed) == [1004, 1004, 1005, 1006]
    assert get_injected_ids(deduplicated) == [1004, 1006]
    assert (
        1006,
        retained_text := " ".join(words[50:90]),
        "en",
        None,
        len(retained_text),
    ) in deduplicated
    assert set(mixed) < set(deduplicated) and set(multiset(mixed).values()) == {1, 2, 3}
    digests = [(row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed]
    assert multiset((row.doc_id, row.decoded_sha256) for row in encoded) == multiset(
        digests
    )
    assert all(row.n_tokens == len(row.token_ids) for row in encoded)
    assert multiset(corpus_pipeline.run(spark, str(tmp_path))) == multiset(encoded)


@pytest.mark.parametrize(
    "rows, kept", [([], 0), ([(None, LONG_TEXT, "en", None, None), (None,) * 5], 1)]
)
def test_pipeline_handles_empty_table_and_single_long_document(
    spark, table, tmp_path, rows, kept
):
    table(rows, **COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == kept
