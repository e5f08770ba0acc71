"""Segment users by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.functions.times import DAY, whole_units_between
from orderwake.session import cached, checkpoint_dataframe

_FEATURE_EXPRESSIONS = {
    "frequency": "ln(order_count)",
    "value": "log1p(spend)",
    "idleness": "double(idle_days)",
}

# Before clustering, features are quantised to a grid with this many steps per standard deviation.
_GRID_STEPS = 50


def segment_users(state: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's ``order_count``, ``spend``, ``idle_days`` and the k-means ``segment`` based on them.

    k-means is fitted on the non-empty grid cells, weighted by user count. The number of cells plateaus
    as users are added, and the iterations never scan the user table. Each user is then assigned to the
    nearest centroid. Segments are numbered from the least to the most frequent buyers.
    """
    users = checkpoint_dataframe(_build_user_features(state))
    standardised = _standardise_features(users)
    distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - {coordinate!r}D, 2)"
            for feature, coordinate in zip(_FEATURE_EXPRESSIONS, centroid)
        )
        for centroid in _fit_centroids(standardised, num_segments)
    )
    return standardised.selectExpr(
        "*", f"array({distances_sql}) AS distances"
    ).selectExpr(
        *users.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS segment",
    )


def _build_user_features(state: DataFrame) -> DataFrame:
    users = (
        state.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("sum(greatest(amount, 0)) AS spend"),
            F.expr("max(updated_at) AS last_active"),
        )
    )
    with_reference_time = users.withColumn(
        "now", state.agg(F.max("updated_at")).scalar()
    )
    idle_days = whole_units_between("last_active", "now", DAY).alias("idle_days")
    return with_reference_time.select("user_id", "order_count", "spend", idle_days)


def _standardise_features(users: DataFrame) -> DataFrame:
    """Add the feature columns, scaled to zero mean and unit variance. Constant features are set to 0."""
    moments = users.selectExpr(
        *(
            f"array(avg({expr}), stddev_pop({expr}))"
            for expr in _FEATURE_EXPRESSIONS.values()
        )
    ).first()
    scaled = [
        (
            f"({expr} - {mean:.12e}D) / {stddev:.12e}D AS {feature}"
            if stddev
            else f"0D AS {feature}"
        )
        for (feature, expr), (mean, stddev) in zip(
            _FEATURE_EXPRESSIONS.items(), moments
        )
    ]
    return users.selectExpr("*", *scaled)


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    quantised = [
        F.expr(f"rint({feature} * {_GRID_STEPS}) / {_GRID_STEPS} AS {feature}")
        for feature in _FEATURE_EXPRESSIONS
    ]
    cells = points.groupBy(*quantised).count()
    # Seeded initialisation still depends on partitioning and row order, so make both deterministic.
    sorted_cells = cells.repartition(4, *_FEATURE_EXPRESSIONS).sortWithinPartitions(
        *_FEATURE_EXPRESSIONS
    )
    with cached(
        VectorAssembler(
            inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
        ).transform(sorted_cells)
    ) as vectors:
        first_cells = vectors.select(*_FEATURE_EXPRESSIONS).take(num_segments + 1)
        if len(first_cells) <= num_segments:
            return sorted(map(list, first_cells)) or [[0.0] * len(_FEATURE_EXPRESSIONS)]
        model = KMeans(k=num_segments, weightCol="count", seed=1, maxIter=300).fit(
            vectors
        )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
