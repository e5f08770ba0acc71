"""Estimate the domain proportions of a text with a naive Bayes classifier over hashed words."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.tasks import Batches, map_batches, text_or_empty, slice_by_text_bytes
from orderwake.llm.words import RaggedArray, TokenizedTexts

# Hash buckets per domain. Keeps the model size independent of the size of the training data.
WORD_BUCKETS = 1 << 16

# Texts are classified in passages of this many words, so mixed-domain texts get a partial membership in each domain.
PASSAGE_WORDS = 32

# Interpolation weight of the pooled word distribution. Prevents rare words from favouring small domains.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and expected share of words per domain. Texts with no words get the priors."""
        words = _hash_words(texts)
        passages = RaggedArray.ranges(
            np.zeros(len(words), np.int64), -(-words.counts // PASSAGE_WORDS)
        )
        starts = words.offsets[passages.owners] + passages.values * PASSAGE_WORDS
        lengths = np.diff(starts, append=len(words.values))
        passage_scores = [
            np.add.reduceat(log_probs[words.values], starts)
            for log_probs in self.log_likelihoods
        ]
        logits = np.array(passage_scores) + self.log_priors[:, None]
        odds = np.exp(logits - logits.max(axis=0))
        domain_counts = [
            np.bincount(passages.owners, lengths * probs, len(words))
            for probs in odds / odds.sum(axis=0)
        ]
        shares = np.column_stack(domain_counts) / np.maximum(words.counts, 1)[:, None]
        return words.counts, np.where(
            words.counts[:, None] > 0, shares, np.exp(self.log_priors)
        )


def fit_domain_model(
    labelled_docs: DataFrame, label_col: str, domains: Sequence[str]
) -> DomainModel:
    """Fit the model on the word counts of ``text``, ignoring rows whose ``label_col`` is not in ``domains``.

    A domain with no training words is never predicted. If no domain has any, all are equally likely.
    """
    domain_index = (
        F.array_position(F.lit(list(domains)), F.col(label_col).cast("string")) - 1
    )
    examples = labelled_docs.select(
        domain_index.alias("domain"), text_or_empty().alias("text")
    ).where("domain >= 0")
    partial_counts = map_batches(
        examples, partial(_count_words, domains=len(domains)), "cell long, words long"
    )
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.zeros((len(domains), WORD_BUCKETS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["words"].to_numpy()
    totals = counts.sum(axis=1) if counts.any() else np.ones(len(domains))
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + WORD_BUCKETS)
    likelihoods = (1 - _SMOOTHING) * counts / np.maximum(totals, 1)[
        :, None
    ] + _SMOOTHING * pooled
    log_priors = np.log(
        totals / totals.sum(), out=np.full(len(domains), -np.inf), where=totals > 0
    )
    return DomainModel(
        tuple(domains), log_priors, np.log(likelihoods).astype(np.float32)
    )


def _hash_words(texts: pa.Array) -> RaggedArray:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    buckets = (words.vocabulary_hashes() % WORD_BUCKETS).astype(np.int64)
    return RaggedArray(buckets[words.ids.values], words.ids.offsets)


def _count_words(batches: Batches, domains: int) -> Batches:
    counts = np.zeros(domains * WORD_BUCKETS, np.int64)
    for part in slice_by_text_bytes(batches):
        words = _hash_words(part["text"])
        counts += np.bincount(
            part["domain"].to_numpy()[words.owners] * WORD_BUCKETS + words.values,
            None,
            len(counts),
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "words": counts[counts > 0]})
