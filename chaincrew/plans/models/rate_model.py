"""Logistic regression that predicts a rate between 0 and 1 from play-level columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, exp, greatest, least, lit

from chaincrew.functions.predicates import null_as_false
from chaincrew.sources.files import FileSystem
from chaincrew.sources.workspace import materialize


@dataclass(frozen=True)
class RateModel:
    """A logistic regression whose ``features`` may reference only the ``inputs`` columns.

    ``penalty`` is a fixed L2 penalty, so its effect diminishes as the training set grows.
    """

    name: str
    inputs: Sequence[str]
    features: Callable[[], list[Column]]
    penalty: float = 1.0

    def train(self, examples: DataFrame, label: Column, models_dir: str) -> Column:
        """Fit and save the model; return its prediction column, null if there are no examples.

        Examples with identical inputs are first aggregated into one weighted row, which leaves the
        fit unchanged. Newton's method then needs only a few passes over those rows.
        """
        weighted_examples = materialize(
            examples.groupBy(*self.inputs)
            .agg(avg(label).alias("label"), count("*").alias("weight"))
            .repartition(
                examples.sparkSession.sparkContext.defaultParallelism, *self.inputs
            ),
            self.name,
        )
        n_examples = weighted_examples.agg(F.sum("weight")).first()[0]
        if not n_examples:
            return lit(None).cast("double")
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=self.penalty / n_examples,
            tol=1e-3,
        )
        vectors = weighted_examples.withColumn(
            "features", array_to_vector(array(*self.features()))
        )
        file_system = FileSystem(examples.sparkSession, models_dir)
        with file_system.staging_folder(models_dir) as staging_dir:
            regression.fit(vectors).save(staging_dir)
            file_system.replace_folder(staging_dir, self._path(models_dir))
        return self.saved_prediction(models_dir)

    def saved_prediction(self, models_dir: str) -> Column:
        """Load the saved model as a native expression so scoring stays in whole-stage codegen."""
        model = GeneralizedLinearRegressionModel.load(self._path(models_dir))
        terms = zip(self.features(), model.coefficients.toArray().tolist(), strict=True)
        log_odds = (
            reduce(add, (feature * weight for feature, weight in terms))
            + model.intercept
        )
        return 1 / (1 + exp(-log_odds))

    def _path(self, models_dir: str) -> str:
        return f"{models_dir}/{self.name}"


def ramp(value: Column | str, start: float, end: float) -> Column:
    """Clamp ``value`` to [``start``, ``end``] and scale it linearly to [0, 1]. Null maps to 0."""
    clamped = least(greatest(value, lit(float(start))), lit(float(end)))
    return (clamped - start) / (end - start)


def piecewise_linear_features(value: Column | str, *knots: float) -> list[Column]:
    """Build a linear spline basis over ``knots`` that is constant outside their range."""
    return [ramp(value, start, end) for start, end in pairwise(knots)]


def indicator(condition: Column) -> Column:
    return null_as_false(condition).cast("double")
