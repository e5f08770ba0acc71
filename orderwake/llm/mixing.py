"""Resample a corpus so that its token distribution across domains matches target weights.

Domain membership is soft, so sampling rates cannot simply be looked up per domain. Each document gets its own
rate instead. Projected gradient descent adjusts the rates, within their bounds, until each domain's expected
token count matches its target in the least-squares sense.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.llm.domains import DomainModel
from orderwake.llm.staging import scratch_tables
from orderwake.llm.tasks import select_id_and_text, map_texts, text_or_empty
from orderwake.llm.words import RaggedArray

# Regularizes the domain overlap matrix so that indistinguishable domains do not cause huge steps.
_RIDGE = 1e-3


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and solver settings. Tokens are whitespace-delimited words.

    ``budget`` is the output size as a multiple of the corpus, and ``max_rate`` caps a document's expected number of
    copies. Fitting stops when no domain's total changes by more than ``tolerance`` of the corpus, or at ``max_steps``.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-5
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or sum(self.weights.values()) <= 0:
            raise ValueError("weights must not be negative, and one must be positive")
        if not 0 < self.budget <= self.max_rate:
            raise ValueError("the budget must be positive and at most max_rate")


def compute_mixing_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    """Return ``doc_id, n_tokens, domain, posteriors, rate, copies`` for each ``(doc_id, text)`` row.

    ``posteriors`` is ordered like ``model.domains``, and ``domain`` is its argmax, with ties going to the first. ``copies``
    is the rate, stochastically rounded using a hash of id, text and seed, so duplicate rows all count and get the same
    result. A null, empty or blank text has rate 0. Weights are normalized over the domains that have tokens; if they
    cannot be met within ``max_rate``, the closest feasible totals are used.
    """
    with_rates = _with_sampling_rates(
        select_id_and_text(docs), F.col("doc_id"), model, mixture
    )
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    domain = F.element_at(F.lit(list(model.domains)), argmax_position).alias("domain")
    return with_rates.select(
        F.col("carried").alias("doc_id"),
        "n_tokens",
        domain,
        "posteriors",
        "rate",
        "copies",
    )


def resample_documents(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    """Repeat each full row of ``docs`` by its ``copies`` count from ``compute_mixing_rates``, without shuffling the rows."""
    with_rates = _with_sampling_rates(docs, F.struct("*"), model, mixture)
    return with_rates.select(
        "carried", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("carried.*")


def _with_sampling_rates(
    docs: DataFrame, passthrough_col: Column, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    def classify(texts: pa.Array) -> list:
        token_counts, posteriors = model.memberships(texts)
        return [
            token_counts,
            RaggedArray(
                posteriors.ravel(), np.arange(len(posteriors) + 1) * len(model.domains)
            ).to_arrow(),
        ]

    row_hash = F.xxhash64(
        F.col("doc_id").cast("long"), text_or_empty(), F.lit(mixture.seed)
    )
    uniform_draw = F.shiftrightunsigned(row_hash, 32) / 2**32
    rows = docs.select(
        passthrough_col.alias("carried"),
        uniform_draw.alias("lot"),
        text_or_empty().alias("text"),
    )
    membership_schema = "n_tokens long, posteriors array<double>"
    with scratch_tables(docs.sparkSession) as store:
        steps = _compute_descent_steps(
            store(map_texts(rows, classify, membership_schema, [])),
            model.domains,
            mixture,
        )
    with_rates = map_texts(
        rows, classify, membership_schema, ["carried", "lot"]
    ).withColumn("rate", _rate_after_steps(steps, mixture))
    return with_rates.withColumn(
        "copies", F.floor(F.col("rate") + F.col("lot")).cast("int")
    )


def _compute_descent_steps(
    memberships: DataFrame, domains: tuple[str, ...], mixture: MixtureConfig
) -> list[np.ndarray]:
    """Return the gradient descent steps. Each takes one pass over ``memberships`` and holds one value per domain.

    Residuals are preconditioned with the inverse of the domain overlap matrix. This makes a step size of 1 stable,
    and nearly exact as long as no rate is clipped.
    """
    exploded = memberships.selectExpr(
        "n_tokens", "posteriors", "posexplode(posteriors) AS (one, share)"
    )
    overlap_aggs = (
        F.sum(F.col("n_tokens") * F.col("share") * F.col("posteriors")[index])
        for index in range(len(domains))
    )
    overlap = np.array(
        [
            row[1:]
            for row in sorted(exploded.groupBy("one").agg(*overlap_aggs).collect())
        ],
        float,
    )
    if not overlap.any():
        return []
    total_tokens = overlap.sum()
    has_tokens = overlap.sum(axis=0) >= 0.5
    weights = (
        np.array([mixture.weights.get(domain, 0.0) for domain in domains]) * has_tokens
    )
    targets = mixture.budget * total_tokens * weights / (weights.sum() or 1)
    preconditioner = np.linalg.pinv(
        (overlap + _RIDGE * np.diag(overlap.sum(axis=0)))
        * np.outer(has_tokens, has_tokens)
    )

    steps = []
    totals = mixture.budget * overlap.sum(axis=0)
    expected_token_aggs = [
        F.sum(F.col("rate") * F.col("n_tokens") * F.col("posteriors")[index])
        for index in range(len(domains))
    ]
    for _ in range(mixture.max_steps):
        steps.append(preconditioner @ (targets - totals))
        with_rates = memberships.withColumn("rate", _rate_after_steps(steps, mixture))
        previous_totals = totals
        totals = np.array(with_rates.agg(*expected_token_aggs).first())
        if np.abs(totals - previous_totals).max() <= mixture.tolerance * total_tokens:
            break
    return steps


def _rate_after_steps(steps: list[np.ndarray], mixture: MixtureConfig) -> Column:
    """Compute each document's rate by replaying the steps on its posteriors, so no intermediate rates are stored."""

    def apply_projected_step(rate: Column, step: Column) -> Column:
        deltas = F.zip_with(
            "posteriors", step, lambda posterior, delta: posterior * delta
        )
        updated_rate = F.aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(mixture.max_rate))
        )

    steps_col = F.from_json(
        F.lit(str([step.tolist() for step in steps])), "array<array<double>>"
    )
    return F.when(
        F.col("n_tokens") > 0,
        F.aggregate(steps_col, F.lit(float(mixture.budget)), apply_projected_step),
    ).otherwise(0.0)
