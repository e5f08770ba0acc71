"""Tests for each pipeline stage on a synthetic corpus with injected defects and edge cases, and on an empty corpus."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from orderwake.llm.staging import stored
from orderwake.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    labels,
    generate_prose,
    with_conflicting_columns,
)

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SYLLABLES = {
    "en": "ka lo mi nu",
    "de": "pe du ga ro",
    "es": "zi fo xu ba",
    "fr": "ny qe wi ty",
}
JUNK_DOC_IDS = list(range(200, 220))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the corpus and return its directory. Document 300 duplicates 1, and 301 is a near duplicate of 2."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    languages = [*SYLLABLES, "en"] * 20 + ["en"] * 60
    docs = [
        (n, generate_prose(rng, 20, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    docs += [(n, "BUY!! " * n, "en") for n in JUNK_DOC_IDS] + [
        (300, *docs[1][1:]),
        (301, docs[2][1] + " Fin.", None),
    ]
    docs += [(*row, None) for row in EDGE_CASE_DOCUMENTS]
    docs_df = create_local_dataframe(
        spark, [(*doc, None, None) for doc in docs], COLUMNS
    )
    with_conflicting_columns(docs_df).write.parquet(f"{path}/documents.parquet")
    quality_labels = [(n, int(n not in JUNK_DOC_IDS)) for n in range(0, 220, 2)]
    labels(spark, quality_labels, "quality").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", [*JUNK_DOC_IDS, 901, 902, 903]),
        ("exact_dedup", [1, 901, 904]),
        ("near_dedup", [*JUNK_DOC_IDS[1:], 300, 301, 904]),
    ],
)
def test_filter_stage_drops_only_expected_documents(spark, folder, name, dropped):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert filtered_df.dtypes == list(COLUMNS.items())
    before = Counter(rows(docs_df, *COLUMNS))
    after = Counter(rows(filtered_df))
    assert after <= before
    assert [row[0] for row in (before - after).elements()] == dropped


def test_language_mixing_matches_target_shares(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").where(
        "NOT doc_id <=> 906 AND NOT text LIKE 'BUY%'"
    )
    token_counts = Counter()
    for lang, text in rows(
        corpus_pipeline.mix_languages(spark, docs_df, folder), "lang", "text"
    ):
        token_counts[lang] += len(text.split())
    assert [
        token_counts[lang] / token_counts.total() for lang in SYLLABLES
    ] == pytest.approx([0.4, 0.2, 0.2, 0.2], abs=0.06)


def test_mixing_and_encoding_handle_edge_case_rows(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.mix_languages(spark, docs_df, folder)
    assert set(rows(mixed_df)) <= set(
        rows(docs_df.where("text RLIKE '[a-zA-Z]'"), *COLUMNS)
    )
    encoded_df = stored(corpus_pipeline.encode(spark, docs_df, folder))
    assert rows(encoded_df, "doc_id") == rows(docs_df, "doc_id")
    assert rows(encoded_df.where("n_tokens = 0"), "doc_id") == [(901,), (902,), (903,)]


def test_full_pipeline_removes_junk_duplicate_and_blank_documents(spark, folder):
    ids = {
        doc_id
        for (doc_id,) in rows(
            corpus_pipeline.run(spark, folder).where("n_tokens > 0"), "doc_id"
        )
    }
    assert len(ids) > 50 and ids.isdisjoint([1, *JUNK_DOC_IDS, 301, 901, 902, 903])


def test_empty_corpus_produces_empty_output(spark, place):
    create_local_dataframe(spark, [], COLUMNS).write.parquet(place("documents.parquet"))
    labels(spark, [], "quality").write.parquet(place("labels.parquet"))
    assert corpus_pipeline.run(spark, place("")).isEmpty()
