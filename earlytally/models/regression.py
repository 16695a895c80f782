"""Linear models fitted with MLlib and scored as plain column expressions.

Scoring with an expression keeps the pass over all voters in whole-stage codegen, with no vectors.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, log

from earlytally.scratch import materialize

# Minimal regularization to stabilize fits on constant, collinear or perfectly separating features.
_L2_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    fallback: Column,
) -> Column:
    """Fit a logistic regression and return the predicted probability that `label` is true.

    Returns `fallback` if the examples do not contain both classes.
    """
    training = _build_training_set(examples, features, label, weight)
    if training is None:
        return fallback
    model = LogisticRegression(weightCol="weight", regParam=_L2_PENALTY, tol=1e-4).fit(
        training
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_linear_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    fallback: Column,
    *,
    intercept: bool = True,
) -> Column:
    """Predict `label` by weighted least squares, or return `fallback` if the label is constant."""
    training = _build_training_set(examples, features, label, weight)
    if training is None:
        return fallback
    regression = LinearRegression(
        weightCol="weight",
        regParam=_L2_PENALTY,
        solver="normal",
        fitIntercept=intercept,
    )
    return _linear_predictor(regression.fit(training), features)


def smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of a success rate with Laplace (add-one) smoothing."""
    return log((successes + 1) / (trials - successes + 1))


def _build_training_set(
    examples: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> DataFrame | None:
    training = materialize(
        examples.select(
            array_to_vector(array(*[f.cast("double") for f in features])).alias(
                "features"
            ),
            label.cast("double").alias("label"),
            weight.cast("double").alias("weight"),
        )
    )
    (has_label_variance,) = training.agg(F.min("label") < F.max("label")).first()
    return training if has_label_variance else None


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = zip(model.coefficients, features, strict=True)
    return sum(
        (float(c) * feature.cast("double") for c, feature in terms),
        lit(model.intercept),
    )
