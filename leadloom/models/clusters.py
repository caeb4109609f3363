"""K-means clustering of customer RFM profiles, used to cross-check the fixed segment grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from leadloom.models.common import ModelStore, ModelResult, feature_vector
from leadloom.session import materialize

# Log-transform frequency and monetary value so that a few outliers don't dominate the clusters.
_FEATURE_EXPRS = ("double(recency)", "log1p(frequency)", "log1p(double(monetary))")


def _standardised_features(scaling: Mapping[str, Sequence[float]]) -> Column:
    """Return a customer's standardised feature vector. Zero-variance features become 0."""
    feature_stats = zip(
        _FEATURE_EXPRS, scaling["means"], scaling["deviations"], strict=True
    )
    return feature_vector(
        [
            try_divide(F.expr(expr) - mean, lit(stddev))
            for expr, mean, stddev in feature_stats
        ]
    )


def assign_clusters(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add `cluster`, the index of the nearest centroid, using the saved model and scaling parameters."""
    store = ModelStore(profiles.sparkSession, model_path)
    predictions = store.load(KMeansModel).transform(
        profiles.withColumn("features", _standardised_features(store.settings()))
    )
    return predictions.withColumn("cluster", col("prediction").cast("long")).drop(
        "features", "prediction"
    )


def train_clusters(
    profiles: DataFrame, model_path: str, num_clusters: int = 8, seed: int = 1
) -> ModelResult:
    """Fit k-means to standardised profiles, save the model and scaling, and assign each customer to a cluster.

    `unexplained_share` is the within-cluster sum of squares divided by the total sum of squares.
    """
    profiles = materialize(profiles)
    scaling = (
        profiles.selectExpr(
            "count(*) AS customers",
            f"array({', '.join(f'avg({expr})' for expr in _FEATURE_EXPRS)}) AS means",
            f"array({', '.join(f'stddev_pop({expr})' for expr in _FEATURE_EXPRS)}) AS deviations",
        )
        .first()
        .asDict()
    )
    if not scaling["customers"]:
        return ModelResult(profiles.withColumn("cluster", lit(0).cast("long")), {})

    features_df = profiles.select(_standardised_features(scaling).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    store = ModelStore(profiles.sparkSession, model_path)
    store.save(model, scaling)
    total_ss = scaling["customers"] * sum(
        stddev > 0 for stddev in scaling["deviations"]
    )
    store.report(
        {
            "rows": scaling["customers"],
            "unexplained_share": (
                model.summary.trainingCost / total_ss if total_ss else None
            ),
        }
    )
    return ModelResult(assign_clusters(profiles, model_path), store.quality())
