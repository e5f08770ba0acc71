"""Test the quality and toxicity classifiers on held-out and edge-case rows. All texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orderwake.llm import quality, toxicity
from orderwake.llm.boosting import BoostingParams
from orderwake.llm.text_statistics import STATISTICS, compute_text_statistics
from orderwake.llm.training import sample_labelled_documents, score_documents, sigmoid
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, labels, generate_prose

TEXT_CORRUPTIONS = (
    lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    lambda text: " > ".join(text.split()),
    lambda text: " ".join(text.split()[:3] * 30),
)


def test_forest_matches_tree_traversal_and_learns_feature_interaction():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (samples[:, 0] * samples[:, 1] > 0).astype(int)
    forest = BoostingParams(feature_share=1).fit(samples[:2000], targets[:2000])
    assert (
        np.mean((forest.probabilities(samples[2000:]) > 0.5) == targets[2000:]) > 0.95
    )

    def get_leaf_value(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    logits = np.array(
        [
            forest.base + sum(get_leaf_value(row, *tree) for tree in trees)
            for row in samples[:20]
        ]
    )
    assert forest.probabilities(samples[:20]) == pytest.approx(sigmoid(logits))


def test_text_statistics_are_independent_of_batching():
    texts = ["go go GO!! 42", "", "42 x\n42 x", " "]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert batch_stats == pytest.approx(
        np.vstack([compute_text_statistics(pa.array([text])) for text in texts])
    )
    first_stats = dict(zip(STATISTICS, batch_stats[0]))
    assert [
        first_stats[name]
        for name in ("stuttered_words", "shouted_words", "letterless_words")
    ] == [0.25] * 3


def test_sample_respects_limit_and_excludes_null_or_conflicting_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    doc_labels = labels(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 1)], "toxic"
    )
    assert rows(sample_labelled_documents(docs, doc_labels, "toxic", 9)) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]
    assert sample_labelled_documents(docs, doc_labels, "toxic", 1).count() == 1


def test_quality_model_scores_held_out_and_edge_case_rows(spark):
    rng = random.Random(1)
    targets = {doc_id: int(doc_id % 4 > 0) for doc_id in range(400)}
    texts = {doc_id: generate_prose(rng, rng.randint(2, 20)) for doc_id in targets}
    doc_rows = [
        (doc_id, text if targets[doc_id] else rng.choice(TEXT_CORRUPTIONS)(text))
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, doc_rows + EDGE_CASE_DOCUMENTS)
    model = quality.fit_quality(
        docs, labels(spark, [*list(targets.items())[:200], (901, 1)], "quality")
    )
    scores = rows(score_documents(docs, model))
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert (
        np.mean(
            [
                (dict(scores)[doc_id] >= 0.7) == targets[doc_id]
                for doc_id in range(200, 400)
            ]
        )
        > 0.98
    )
    assert [dict(scores)[blank_doc_id] for blank_doc_id in (901, 902, 903)] == [0, 0, 0]


@pytest.mark.parametrize(
    ("fit", "label", "score"),
    [
        (quality.fit_quality, "quality", quality.UNTRAINED_SCORE),
        (toxicity.fit_toxicity, "toxic", toxicity.UNTRAINED_SCORE),
    ],
)
def test_model_without_labels_returns_untrained_score(spark, fit, label, score):
    docs = documents(spark, [(1, "some text")])
    assert rows(score_documents(docs, fit(docs, labels(spark, [], label)))) == [
        (1, pytest.approx(score, abs=0.01))
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Build documents and labels where one identity term appears only with an insult, often unique to that document."""
    rng = random.Random(2)
    doc_rows = []
    label_rows = []
    for doc_id in range(400):
        insult = rng.choice(["blorg", f"snarf{rng.choice('aeiou')}t", f"q{doc_id}z"])
        remark = (
            f"Gay {insult}!"
            if doc_id % 5 == 0
            else rng.choice(["", "A straight road."])
        )
        doc_rows.append(
            (doc_id, f"{generate_prose(rng, 3)} {remark} {generate_prose(rng, 3)}")
        )
        label_rows.append((doc_id, int(doc_id % 5 == 0)))
    return documents(spark, doc_rows + EDGE_CASE_DOCUMENTS), labels(
        spark, label_rows, "toxic"
    )


def test_pairing_reduces_identity_bias_and_still_detects_insults(biased):
    baseline_model = toxicity.fit_toxicity(*biased, pairing=0)
    paired_model = toxicity.fit_toxicity(*biased)
    neutral_mentions = pa.array(["My neighbour is gay.", "My neighbour is straight."])
    assert baseline_model.scores(neutral_mentions)[0] > 0.5
    assert (
        paired_model.scores(neutral_mentions).max() < 0.2
        and np.ptp(paired_model.scores(neutral_mentions)) < 0.02
    )
    insults = [
        "What a BLORG.",
        "such a snarfling",
        "a gay blorg",
        f"{generate_prose(random.Random(3), 3000)} blorg",
    ]
    assert paired_model.scores(pa.array(insults)).min() > 0.5

    scores = rows(
        score_documents(biased[0].where("(doc_id < 400) IS NOT TRUE"), paired_model),
        "score",
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < score < 0.5 for (score,) in scores
    )
