"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
    tolerance: float = 1e-12,
) -> Column:
    """Return the probability that ``label_col`` is true, as an expression over ``feature_cols``.

    The fit minimises the mean log loss plus ``penalty`` times the squared weights of the unscaled
    features. The probability is null unless ``examples`` contains both classes.
    """
    if examples.select(label_col).distinct().count() < 2:
        return lit(None).cast("double")
    training = examples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=tolerance, maxIter=500
    ).fit(training)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
