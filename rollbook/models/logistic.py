"""Logistic regression that scans its training data once and scores with a column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, log

from rollbook.sources.scratch import materialize
from rollbook.sources.values import create_literal_df


@dataclass(frozen=True)
class LogisticModel:
    """A fitted intercept and weights keyed by feature name."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of the positive class."""
        terms = [
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of an observed rate, with Laplace (add-one) smoothing."""
    return log((successes + 1) / (trials - successes + 1))


def fit_logistic(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> LogisticModel:
    """Fit a logistic regression model on all rows.

    Features are rounded to one decimal place and identical rows are counted, so the optimizer
    iterates over a small weighted table. One pseudo-observation per class keeps the fit defined
    when the input is empty or contains a single class.
    """
    values = array(
        *[F.round(feature.cast("double"), 1) for feature in features.values()]
    )
    counts_df = df.groupBy(
        values.alias("values"), label.cast("double").alias("label")
    ).count()
    prior_df = create_literal_df(
        df.sparkSession,
        [([0.0] * len(features), outcome, 1) for outcome in (0.0, 1.0)],
        "values array<double>, label double, count bigint",
    )
    train_df = materialize(counts_df.union(prior_df)).withColumn(
        "features", array_to_vector("values")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(train_df)
    # Round off floating-point noise from varying summation order to keep scores reproducible.
    weights = [round(float(weight), 4) for weight in model.coefficients.toArray()]
    return LogisticModel(
        round(model.intercept, 4), dict(zip(features, weights, strict=True))
    )
