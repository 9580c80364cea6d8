"""Linear models fitted with MLlib. Each comes back as a column expression, so scoring stays in generated code."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps a fit well defined when features are collinear or the outcomes can be told apart perfectly.
L2_PENALTY = 1e-4
# Residuals below this weigh no more than it, which keeps the reweighting stable.
MIN_RESIDUAL = 0.25


def fit_median_regression(
    rows: DataFrame,
    features: Sequence[str],
    target: Column,
    spread: Column,
    passes: int = 4,
) -> Column:
    """The linear function of ``features`` with the least absolute error. Without rows it is zero.

    MLlib minimises squared errors, so each pass divides a row's weight by its error in the pass before. ``spread``
    is a first guess at that error.
    """
    fitted = F.lit(0.0)
    if rows.isEmpty():
        return fitted
    learner = LinearRegression(solver="normal", regParam=L2_PENALTY, weightCol="weight")
    for _ in range(passes):
        weight = (1 / F.greatest(spread, F.lit(MIN_RESIDUAL))).alias("weight")
        fitted = _linear_predictor(
            learner.fit(_build_training_data(rows, features, target, weight)), features
        )
        spread = F.abs(target - fitted)
    return fitted


def fit_logistic_regression(
    rows: DataFrame, features: Sequence[str], outcome: Column
) -> Column:
    """The probability of a boolean ``outcome`` by logistic regression. Without rows it is one half."""
    if rows.isEmpty():
        return F.lit(0.5)
    log_odds = _linear_predictor(
        LogisticRegression(regParam=L2_PENALTY).fit(
            _build_training_data(rows, features, outcome)
        ),
        features,
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_training_data(
    rows: DataFrame, features: Sequence[str], label: Column, *more: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*features))
    return rows.select(
        vector.alias("features"), label.cast("double").alias("label"), *more
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    # Eight digits hide the order in which tasks happened to add up their sums.
    intercept, *slopes = (
        float(f"{number:.7e}")
        for number in (model.intercept, *model.coefficients.toArray())
    )
    return sum(
        (slope * F.col(name) for slope, name in zip(slopes, features)), F.lit(intercept)
    )
