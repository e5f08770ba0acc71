"""Tests that sampling rates give each domain its target token share."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from orderwake.llm.domains import fit_domain_model
from orderwake.llm.mixing import MixtureConfig, resample_documents, compute_mixing_rates
from orderwake.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, with_conflicting_columns, words

SYLLABLES = {"web": "ka lo mi", "books": "pe du ga", "code": "zi fo xu"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return labelled single-domain texts, unlabelled texts that are half web and half books, and edge-case rows."""
    rng = random.Random(0)
    sources = ["web"] * 210 + ["books"] * 60 + ["code"] * 30
    samples = [
        (" ".join(words(rng, rng.randint(20, 200), SYLLABLES[source])), source)
        for source in sources
    ]
    samples += [
        (
            " ".join(
                words(rng, 64, SYLLABLES["web"]) + words(rng, 64, SYLLABLES["books"])
            ),
            None,
        )
    ] * 60
    docs = [(doc_id, *sample) for doc_id, sample in enumerate(samples)] + [
        (*row, None) for row in EDGE_CASE_DOCUMENTS
    ]
    return with_conflicting_columns(
        create_local_dataframe(
            spark, docs, {"doc_id": "bigint", "text": "string", "source": "string"}
        )
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_model(corpus, "source", [*SYLLABLES, "absent"])


def expected_shares(rates_df):
    token_counts, posteriors, rates = map(
        np.array, zip(*rows(rates_df, "n_tokens", "posteriors", "rate"))
    )
    return (token_counts * rates) @ posteriors / token_counts.sum()


def test_expected_token_shares_match_targets(corpus, model):
    rates_df = compute_mixing_rates(
        corpus,
        model,
        MixtureConfig({"web": 5, "books": 4, "code": 1, "absent": 3}, budget=0.5),
    )
    assert expected_shares(rates_df) == pytest.approx([0.25, 0.2, 0.05, 0], abs=1e-4)
    assert rates_df.count() == corpus.count()
    assert rows(rates_df.where("doc_id = 300"), "posteriors") == [
        (pytest.approx([0.5, 0.5, 0, 0], abs=0.01),)
    ]
    assert set(rows(rates_df, "doc_id", "domain")) > set(
        rows(corpus.where("source IS NOT NULL"), "doc_id", "source")
    )
    assert rows(rates_df.where("n_tokens = 0"), "doc_id", "rate", "copies") == [
        (doc_id, 0, 0) for doc_id in (901, 902, 903)
    ]


def test_rates_stay_within_bounds_when_targets_are_infeasible(corpus, model):
    rates_df = compute_mixing_rates(
        corpus, model, MixtureConfig({"code": 1}, max_rate=2)
    ).where("doc_id < 360")
    assert set(rows(rates_df, "domain", "rate")) == {
        ("web", 0),
        ("books", 0),
        ("code", 2),
    }


def test_resampling_replicates_rows_by_copy_count(corpus, model):
    config = MixtureConfig({"web": 5, "books": 4, "code": 1})
    rates_df = compute_mixing_rates(corpus, model, config)
    resampled_df = resample_documents(corpus, model, config)
    copies = rows(rates_df, "doc_id", "rate", "copies")
    assert all(abs(count - rate) < 1 for _, rate, count in copies)
    assert sum(count for *_, count in copies) == pytest.approx(
        sum(rate for _, rate, _ in copies), rel=0.05
    )
    assert Counter(rows(resampled_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, _, count in copies for _ in range(count)
    )
    assert set(rows(resampled_df)) <= set(rows(corpus))


@pytest.mark.parametrize(
    "arguments", [({},), ({"a": -1, "b": 2},), ({"a": 1}, 5.0, 4.0)]
)
def test_rejects_invalid_mixture_config(arguments):
    with pytest.raises(ValueError, match="must"):
        MixtureConfig(*arguments)
