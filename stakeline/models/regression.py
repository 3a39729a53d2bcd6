"""Linear models as plain column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

logger = logging.getLogger(__name__)

# L2 penalty relative to the summed loss, so regularization weakens as the training set grows.
_RIDGE_PENALTY = 1.0


def fit_ridge_regression(
    train_df: DataFrame, features: Sequence[str], label: str, baseline: str
) -> Column:
    """Model ``label`` as the ``baseline`` column plus a ridge regression fitted to the residual.

    Returns a prediction expression for any DataFrame with the ``features`` and ``baseline``
    columns. The same fit is used for any training set size. If there are no training rows, logs a
    warning and falls back to ``baseline``.
    """
    residual = (col(label) - col(baseline)).alias("label")
    complete_df = train_df.select(*features, residual).dropna()
    num_rows = complete_df.count()
    if not num_rows:
        logger.warning(
            "no example to learn %s from; predicting %s unchanged", label, baseline
        )
        return col(baseline)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(complete_df)
    model = LinearRegression(regParam=_RIDGE_PENALTY / num_rows, solver="normal").fit(
        assembled_df
    )
    weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    terms = (col(name) * weight for name, weight in weights)
    return sum(terms, col(baseline) + model.intercept)
