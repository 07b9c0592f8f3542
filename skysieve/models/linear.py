"""Linear models, fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysieve.schema import OPERATING_MODES

# Fitted coefficients are rounded to this many decimals to keep predictions reproducible, because
# their low-order bits depend on task completion order.
COEFFICIENT_DECIMALS = 6


def one_hot_encode_mode() -> list[Column]:
    """Return a 0/1 indicator column for each operating mode except the first."""
    return [
        (F.col("operating_mode") == mode).cast("double") for mode in OPERATING_MODES[1:]
    ]


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], target: Column, weight: Column
) -> Column:
    """Fit weighted least squares in one pass and return the prediction expression."""
    training = df.select(
        _assemble_features(features), target.alias("label"), weight.alias("weight")
    )
    model = LinearRegression(solver="normal", weightCol="weight", regParam=1e-3).fit(
        training
    )
    return _linear_predictor(model, features)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str, penalty: float
) -> Column:
    """Fit a logistic regression and return the expression for the positive-class probability.

    If ``df`` has only one class, return that label as a constant; if it is empty, return 0.5.
    """
    label = F.col(label_col).cast("double")
    training = df.select(_assemble_features(features), label.alias("label"))
    positive_rate = training.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if positive_rate is None else positive_rate)
    model = LogisticRegression(regParam=penalty, maxIter=40, tol=1e-4).fit(training)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    weights = model.coefficients.toArray().round(COEFFICIENT_DECIMALS).tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return sum(terms, F.lit(round(model.intercept, COEFFICIENT_DECIMALS)))
