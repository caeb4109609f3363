"""Shared utilities for model training, persistence and evaluation."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, lit, zeroifnull

from leadloom.sources.tables import TableSet

M = TypeVar("M", bound=Model)

_log = logging.getLogger(__name__)

_PROBABILITY_BINS = 2000


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: Mapping[str, float | None]


class ModelStore:
    """Versioned storage for one model. Tracks the latest version along with its settings and metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self._tables = TableSet(spark, path)

    def save(self, model: Model, settings: Mapping[str, Any] | None = None) -> None:
        """Save a model and its inference settings as the current version."""
        version = f"model-{uuid.uuid4().hex[:8]}"
        model.save(f"{self._tables.root}/{version}")
        self._tables.commit(
            {}, {"model": version, "settings": dict(settings or {}), "quality": {}}
        )

    def load(self, model_class: type[M]) -> M:
        """Load the current version."""
        if self._tables.progress("model") is None:
            raise FileNotFoundError(f"No model has been saved in {self._tables.root}")
        return model_class.load(f"{self._tables.root}/{self._tables.progress('model')}")

    def settings(self) -> dict[str, Any]:
        """Return the settings saved with the current version."""
        return self._tables.progress("settings", {})

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log the current version's evaluation metrics and persist them with the model."""
        _log.info("Quality of the model in %s: %s", self._tables.root, metrics)
        self._tables.commit({}, {"quality": dict(metrics)})

    def quality(self) -> dict[str, float | None]:
        """Return the metrics last reported for the current version."""
        return self._tables.progress("quality", {})


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )


def with_prior(examples: DataFrame) -> DataFrame:
    """Add a `weight` of 1, and append two featureless, low-weight pseudo-examples with `label` 0 and 1.

    Their effect on the fit is negligible, but they keep it well defined when the input is empty or has only one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "0.001D AS weight"
    )
    return examples.withColumn("weight", lit(1.0)).unionByName(
        prior, allowMissingColumns=True
    )


def fit_classifier(examples: DataFrame, penalty: float) -> LogisticRegressionModel:
    """Fit a ridge logistic regression to `features`, `label` and `weight`."""
    return LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-4
    ).fit(examples)


def with_probability(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace `features` with the predicted `probability` of the positive class."""
    predictions = model.transform(df).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
    return predictions.drop("features", "rawPrediction", "prediction")


def evaluate_classifier(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute ranking and calibration metrics for `probability` against a binary label column.

    ROC AUC is computed from a fixed-size histogram to avoid a global sort. Rows in the same
    bin count as ties. AUC is None unless both classes are present.
    """
    bins = predictions.groupBy(
        floor(col("probability") * _PROBABILITY_BINS).alias("bin")
    ).agg(
        count("*").alias("rows"),
        F.sum(label_col).alias("positives"),
        F.sum("probability").alias("expected"),
    )
    positives = negatives = 0
    concordant_pairs = probability_sum = 0.0
    for row in sorted(bins.collect()):
        concordant_pairs += row.positives * (negatives + (row.rows - row.positives) / 2)
        positives += row.positives
        negatives += row.rows - row.positives
        probability_sum += row.expected
    row_count = positives + negatives
    return {
        "rows": row_count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "positive_share": positives / row_count if row_count else None,
        "mean_probability": probability_sum / row_count if row_count else None,
    }
