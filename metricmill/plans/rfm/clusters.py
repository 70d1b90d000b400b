"""Customer clustering on RFM measures, as an alternative to quartile-based classes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.functions.arithmetic import population_std, ratio
from metricmill.operators.clustering import fit_clusters, nearest_center
from metricmill.operators.reshape import create_literal_df

FEATURES = ("recency_feature", "frequency_feature", "spend_feature")
MODEL_SCHEMA = (
    "cluster_no int, customers long, center array<double>, group_mean array<double>, "
    "feature_means array<double>, feature_stds array<double>"
)


def _raw_features() -> list[Column]:
    """Return unscaled features, log-transforming frequency and spend as they are heavy-tailed."""
    spend = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    return [F.col("recency").cast("double"), F.log("frequency"), F.log1p(spend)]


def _with_scaled_features(
    customers: DataFrame, means: list[float], stds: list[float]
) -> DataFrame:
    scaled = (
        F.zeroifnull(ratio(feature - mean, F.lit(std)))
        for feature, mean, std in zip(_raw_features(), means, stds, strict=True)
    )
    return customers.withColumns(dict(zip(FEATURES, scaled, strict=True)))


def learn_groups(customers: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit a clustering model and return one row per cluster, numbered by descending spend.

    Each row holds the cluster size, the ``center`` used for assignment, the members'
    ``group_mean`` (both in standardized feature space), and the feature scaling parameters.
    """
    features = _raw_features()
    scaling = customers.agg(
        F.array(*map(F.avg, features)), F.array(*map(population_std, features))
    ).first()
    fit = fit_clusters(
        _with_scaled_features(customers, *scaling), FEATURES, num_clusters, seed
    )
    spend_order = np.argsort(
        -fit.means[:, FEATURES.index("spend_feature")], kind="stable"
    )
    rows = [
        (
            cluster_no,
            int(fit.sizes[i]),
            fit.centers[i].tolist(),
            fit.means[i].tolist(),
            *scaling,
        )
        for cluster_no, i in enumerate(spend_order, start=1)
    ]
    return create_literal_df(customers.sparkSession, rows, MODEL_SCHEMA)


def assign_clusters(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Add the nearest center's ``cluster_no`` to each customer, whether seen in training or not."""
    clusters = sorted(model.collect())
    if not clusters:
        return customers.withColumn("cluster_no", F.lit(None).cast("int"))
    scaled_df = _with_scaled_features(
        customers, clusters[0].feature_means, clusters[0].feature_stds
    )
    nearest_cluster = nearest_center(
        FEATURES, np.array([cluster.center for cluster in clusters])
    )
    return scaled_df.select(*customers.columns, nearest_cluster.alias("cluster_no"))
