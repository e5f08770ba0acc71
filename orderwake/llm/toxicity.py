"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression over binary features (cues). Weights are non-negative, so surrounding benign text
cannot mask an insult. Identity terms in labelled sentences are swapped, and the squared logit difference is added to
the loss (counterfactual logit pairing; Garg et al., AIES 2019). An identity term that is only spuriously correlated
with toxic labels therefore gets no weight. Apply a model with ``training.score_documents``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.llm.staging import scratch_tables
from orderwake.llm.tasks import Batches, map_batches, map_texts, slice_by_text_bytes
from orderwake.llm.toxicity_cues import (
    IDENTITY_TERMS,
    TermSwapper,
    extract_feature_families,
    find_feature_indices,
)
from orderwake.llm.training import sample_labelled_documents, sigmoid
from orderwake.llm.words import RaggedArray, counts_to_offsets

MAX_TRAINING_ROWS = 30_000
MAX_FEATURES = 1_024

# Default score when there are no training labels.
UNTRAINED_SCORE = 0.1

# A feature's G statistic must exceed this threshold, which corresponds to p = 0.001.
_MIN_ASSOCIATION_SCORE = 10.8

# L1 regularization strength, relative to the log loss summed over all rows.
_L1_PENALTY = 0.3
_NUM_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts with no features (e.g. null or empty) score lowest."""
        return sigmoid(
            self.bias
            + _SparseBinaryMatrix(
                find_feature_indices(texts, self.cues), len(self.cues)
            ).times(self.weights)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on ``(doc_id, text)`` rows and ``(doc_id, toxic)`` labels, joined by ``sample_labelled_documents``.

    Executors count features in at most ``max_rows`` texts and select the ``MAX_FEATURES`` most informative. Only
    feature indices are collected, for those texts and up to ``max_rows`` sentence pairs. ``pairing`` weights the mean
    squared logit difference over the pairs relative to the mean log loss; 0 disables the penalty.
    """
    with scratch_tables(docs.sparkSession) as store:
        sample = store(sample_labelled_documents(docs, labels, "toxic", max_rows))
        cues = _select_features(sample)
        features_df = map_texts(
            sample,
            lambda texts: [find_feature_indices(texts, cues).to_arrow()],
            "cues array<int>",
            ["doc_id", "label"],
        )
        training_table = features_df.toArrow().sort_by("doc_id")
        pairs = _top_counterfactual_diffs(
            sample, cues, TermSwapper(identity_terms), max_rows
        )
    features, before, after = (
        _SparseBinaryMatrix.of(column, len(cues))
        for column in (training_table["cues"], pairs["before"], pairs["after"])
    )
    weights, bias = _fit_rprop(
        features, training_table["label"].to_numpy(), before, after, pairing
    )
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], bias)


class _SparseBinaryMatrix:
    """A sparse binary matrix with one row per text and one column per feature."""

    def __init__(self, cues: RaggedArray, width: int):
        self.height, self.width = len(cues), width
        self._rows = cues.owners
        self._columns = cues.values

    @classmethod
    def of(cls, column: pa.ChunkedArray, width: int) -> _SparseBinaryMatrix:
        list_array = column.combine_chunks()
        return cls(
            RaggedArray(
                list_array.flatten().to_numpy(),
                counts_to_offsets(list_array.value_lengths().to_numpy()),
            ),
            width,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self.width)


def _select_features(sample: DataFrame) -> pa.Array:
    """Select the features that are significantly overrepresented in toxic texts, using a G-test."""
    num_rows, num_toxic_rows = sample.agg(F.count("*"), F.sum("label")).first()
    base_rate = ((num_toxic_rows or 0) + UNTRAINED_SCORE) / (num_rows + 1)
    counts = map_batches(
        sample, _count_features, "cue string, texts long, toxic long"
    ).groupBy("cue")
    text_count = F.sum("texts")
    toxic_count = F.sum("toxic")

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = compute_g_term(toxic_count, text_count * base_rate) + compute_g_term(
        text_count - toxic_count, text_count * (1 - base_rate)
    )
    association_score = F.when(toxic_count > text_count * base_rate, g_statistic)
    significant = counts.agg(association_score.alias("evidence")).where(
        F.col("evidence") > _MIN_ASSOCIATION_SCORE
    )
    return pa.array(
        [
            row.cue
            for row in significant.orderBy(F.desc("evidence"), "cue").take(MAX_FEATURES)
        ],
        pa.string(),
    )


def _count_features(batches: Batches) -> Batches:
    for batch in slice_by_text_bytes(batches):
        is_toxic = batch["label"].to_numpy() == 1
        for family in extract_feature_families(batch["text"]):
            distinct_ids = family.ids.distinct()
            text_counts, toxic_counts = (
                np.bincount(ids, minlength=len(family.vocabulary))
                for ids in (
                    distinct_ids.values,
                    distinct_ids.values[is_toxic[distinct_ids.owners]],
                )
            )
            yield pa.record_batch(
                {"cue": family.vocabulary, "texts": text_counts, "toxic": toxic_counts}
            ).filter(text_counts > 0)


def _top_counterfactual_diffs(
    sample: DataFrame, cues: pa.Array, swapper: TermSwapper, max_pairs: int
) -> pa.Table:
    """Return the most frequent (removed, added) feature sets produced by swapping a sentence's identity terms."""
    identity_texts = sample.where(F.lower("text").rlike(swapper.pattern)).select(
        F.make_valid_utf8("text").alias("text")
    )
    diffs = map_batches(
        identity_texts,
        partial(_compute_feature_diffs, cues=cues, swapper=swapper),
        "before array<int>, after array<int>",
    )
    diff_counts = diffs.where("before != after").groupBy("before", "after").count()
    return (
        diff_counts.orderBy(F.desc("count"), "before", "after")
        .limit(max_pairs)
        .toArrow()
    )


def _compute_feature_diffs(
    batches: Batches, cues: pa.Array, swapper: TermSwapper
) -> Batches:
    for batch in slice_by_text_bytes(batches):
        texts = batch["text"].to_pylist()
        # Repeat each sentence so that the repetition features are paired too.
        sentences = [
            f"{sentence} {sentence}"
            for text in texts
            for pair in swapper.counterfactuals(text)
            for sentence in pair
        ]
        feature_sets = [
            set(indices.tolist())
            for indices in find_feature_indices(pa.array(sentences, pa.string()), cues)
        ]
        pairs = list(zip(feature_sets[::2], feature_sets[1::2], strict=True))
        removed, added = [sorted(original - swapped) for original, swapped in pairs], [
            sorted(swapped - original) for original, swapped in pairs
        ]
        yield pa.record_batch(
            [pa.array(column, pa.list_(pa.int32())) for column in (removed, added)],
            ["before", "after"],
        )


def _fit_rprop(
    features: _SparseBinaryMatrix,
    labels: np.ndarray,
    before: _SparseBinaryMatrix,
    after: _SparseBinaryMatrix,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Rprop: each parameter's step size grows until its gradient changes sign."""
    base_rate = (labels.sum() + UNTRAINED_SCORE) / (len(labels) + 1)
    parameters = np.append(
        np.zeros(features.width), np.log(base_rate / (1 - base_rate))
    )
    step_sizes = np.full(len(parameters), 0.05)
    last_signs = np.zeros(len(parameters))
    pairing_scale = 2 * pairing * features.height / max(before.height, 1)
    for _ in range(_NUM_ITERATIONS):
        weights, bias = parameters[:-1], parameters[-1]
        errors = sigmoid(bias + features.times(weights)) - labels
        scaled_logit_diffs = pairing_scale * (
            before.times(weights) - after.times(weights)
        )
        weight_gradient = (
            features.transposed_times(errors)
            + before.transposed_times(scaled_logit_diffs)
            - after.transposed_times(scaled_logit_diffs)
        )
        signs = np.sign(
            np.append(
                weight_gradient + _L1_PENALTY,
                errors.sum() + sigmoid(bias) - UNTRAINED_SCORE,
            )
        )
        signs[:-1][(weights == 0) & (signs[:-1] > 0)] = 0
        sign_agreement = signs * last_signs
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-4,
            0.5,
        )
        last_signs = np.where(sign_agreement < 0, 0, signs)
        parameters = parameters - step_sizes * last_signs
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
