"""L1-penalised linear regression (Lasso) on MLlib, and scoring as column expressions.

Objective: (1/(2m)) Σ (y − b − w·x)² + α Σ|w_j| over the m training rows, with an
unpenalised intercept b. MLlib's ``LinearRegression`` with ``elasticNetParam=1`` and
``standardization=False`` minimises exactly this. For up to 4,096 features it
aggregates the normal-equation statistics in one distributed pass and runs the
L1 solver (OWL-QN) on those small statistics on the driver, so a fit costs one
scan of the training rows regardless of the iteration count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    features: tuple
    intercept: float
    weights: tuple

    def prediction(self) -> Column:
        """b + w·x as a JVM-side column expression (no vector UDF)."""
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            if w != 0.0:
                expr = expr + F.lit(float(w)) * F.col(f"`{f}`")
        return expr

    def weight_of(self, feature: str) -> float:
        return self.weights[self.features.index(feature)]


def assembled(train: DataFrame, features, label: str = "label") -> DataFrame:
    """The label and one vector of all ``features`` per row."""
    rows = train.select(*[F.col(f"`{f}`") for f in features], F.col(label))
    return VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows).select("_features", label)


def fit_assembled(rows: DataFrame, held, features, label: str = "label", alpha: float = 0.1,
                  max_iter: int = 10000, tol: float = 1e-12) -> LinearFit:
    """Fit on some ``features`` of rows whose vectors hold the features ``held``, in that order."""
    places = [list(held).index(f) for f in features]
    used = VectorSlicer(inputCol="_features", outputCol="_used", indices=places).transform(rows)
    model = LinearRegression(featuresCol="_used", labelCol=label, regParam=alpha, elasticNetParam=1.0,
                             standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol).fit(used)
    return LinearFit(tuple(features), float(model.intercept), tuple(float(w) for w in model.coefficients))


def fit_lasso(train: DataFrame, features, label: str = "label", alpha: float = 0.1) -> LinearFit:
    return fit_assembled(assembled(train, features, label), features, features, label, alpha)


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: mae and rmse of ``prediction`` against ``label``."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
