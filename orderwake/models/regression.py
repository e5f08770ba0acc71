"""Fit small generalised linear models on large order datasets.

Orders are pre-aggregated in one pass into groups with identical feature values, a few thousand at
most. The cost of each training iteration is then independent of the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.session import cached

# Feature expressions over the column added by ``with_amount_level``.
AMOUNT_FEATURES = ("coalesce(amount_level, 0)", "amount_level IS NULL")

# Just enough L2 regularisation to keep the fit well-defined when a feature is constant.
_RIDGE = 1e-4


def with_amount_level(orders: DataFrame, is_training: Column) -> DataFrame:
    """Add ``amount_level``: the logarithm of the amount relative to the median, in steps of 0.1.

    It is null for amounts that are missing, non-positive or outliers relative to the ``is_training``
    rows, so that a mistyped amount is treated as unknown instead of being extrapolated.
    """
    scaled_log_sql = "int(round(ln(amount) * 10))"
    quartiles = (
        orders.where(is_training)
        .agg(F.expr(f"percentile({scaled_log_sql}, array(0.25, 0.5, 0.75))"))
        .first()[0]
    )
    q1, median, q3 = quartiles or (0, 0, 0)
    max_deviation = 4 * max(q3 - q1, 5)
    level_sql = f"if(abs({scaled_log_sql} - {median}D) <= {max_deviation}, ({scaled_log_sql} - {median}D) / 10, NULL)"
    return orders.withColumn("amount_level", F.expr(level_sql))


def fit_linear(
    feature_groups: DataFrame, features: Sequence[str], family: str
) -> Column:
    """Regress ``label`` on the SQL expressions ``features``, weighted by ``weight``, and return the linear predictor.

    Rows are sorted before fitting so that reruns are deterministic. The predictor is zero for empty input.
    """
    names = [f"x{i}" for i in range(len(features))]
    numeric = feature_groups.selectExpr(
        "label",
        "weight",
        *(f"double({f}) AS {name}" for f, name in zip(features, names)),
    )
    with cached(
        numeric.repartition(1).sortWithinPartitions(*numeric.columns)
    ) as sorted_groups:
        if sorted_groups.isEmpty():
            return F.lit(0.0)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE
        )
        model = estimator.fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(
                sorted_groups
            )
        )
    terms = [
        f"{coef!r}D * double({feature})"
        for coef, feature in zip(model.coefficients.tolist(), features)
    ]
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms]))
