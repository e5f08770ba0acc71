"""Shared classifier utilities: fold assignment, bounded sampling of labelled documents, and scoring."""

from __future__ import annotations

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.llm.tasks import select_id_and_text, map_texts, text_or_empty


class Classifier(Protocol):
    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``doc_id, label, text`` deterministically by id hash.

    ``labels`` must contain ``doc_id`` and the binary (0/1) ``label_column``. Null labels and ids with conflicting
    labels are dropped. Documents are deduplicated by id, keeping the lexicographically greatest text.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = (
        label_bounds.where("label = highest")
        .drop("highest")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return ``doc_id, score`` per ``(doc_id, text)`` row, including duplicates and null ids, without a shuffle."""
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [model.scores(texts)],
        "score double",
        ["doc_id"],
    )


def filter_by_min_score(
    docs: DataFrame, model: Classifier, threshold: float
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, with all columns and without a shuffle."""
    rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    scored = map_texts(
        rows, lambda texts: [model.scores(texts)], "score double", ["row"]
    )
    return scored.where(F.col("score") >= threshold).select("row.*")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
