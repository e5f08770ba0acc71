"""Document quality classifier using boosted trees over document-level text statistics.

Apply a model with ``training.score_documents`` or ``training.filter_by_min_score``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwake.llm.boosting import BoostingParams, Forest
from orderwake.llm.tasks import map_texts
from orderwake.llm.text_statistics import STATISTICS, compute_text_statistics
from orderwake.llm.training import sample_labelled_documents

MAX_TRAINING_ROWS = 50_000
DEFAULT_BOOSTING = BoostingParams()

# Default score when there are no training labels. Set high so that an untrained model does not filter out documents.
UNTRAINED_SCORE = 0.9


@dataclass(frozen=True)
class QualityModel:
    forest: Forest

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality.

        Null, empty and blank texts have no value as training data and score 0.
        """
        features = compute_text_statistics(texts)
        return np.where(
            features[:, STATISTICS.index("log_words")] > 0,
            self.forest.probabilities(features),
            0.0,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = DEFAULT_BOOSTING,
) -> QualityModel:
    """Train on ``(doc_id, text)`` rows and ``(doc_id, quality)`` labels, joined by ``sample_labelled_documents``.

    Features for at most ``max_rows`` texts are computed on the executors, so no text is collected to the driver.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_rows)
    feature_schema = ", ".join(f"{name} double" for name in STATISTICS)
    features_df = map_texts(
        sample,
        lambda texts: list(compute_text_statistics(texts).T),
        feature_schema,
        ["doc_id", "label"],
    )
    training_table = features_df.toArrow().sort_by("doc_id")
    features = np.column_stack([training_table[name].to_numpy() for name in STATISTICS])
    return QualityModel(
        boosting.fit(
            features, training_table["label"].to_numpy(), prior=UNTRAINED_SCORE
        )
    )
