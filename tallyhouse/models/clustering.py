"""Customer value segmentation with k-means.

MLlib's k-means does not accept initial centroids. Fixed initial centroids make the segments
reproducible and the cluster numbers meaningful, ordered from low to high value.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.customers import customer_activity, with_averages
from tallyhouse.session import get_parallelism
from tallyhouse.workspace import cached, materialize


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and population standard deviation 1. Constant features become 0."""
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in features
    }
    stats = df.agg(
        *(F.array(F.avg(name), stddev).alias(name) for name, stddev in stddevs.items())
    ).first()
    for name, (mean, stddev) in stats.asDict().items():
        df = df.withColumn(
            name, (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        )
    return df


def k_means(
    points: DataFrame,
    features: Sequence[str],
    initial_centroids: Sequence[Sequence[float]],
    max_iterations: int = 20,
) -> DataFrame:
    """Run k-means, adding a 1-based ``cluster_no`` and the ``distance`` to that cluster's final centroid.

    Each iteration is a single aggregation with one row per cluster. Stops early once no assignment changes.
    Ties go to the lower cluster number, and an empty cluster keeps its centroid.
    """
    # The expressions read the centroids from array columns, so they are built only once.
    current_dists, previous_dists, final_dists = (
        _squared_distances(features, name, len(initial_centroids))
        for name in ("now", "before", "final")
    )
    nearest = _nearest_cluster(current_dists)
    feature_means = F.array(*map(F.avg, features))
    any_reassigned = F.bool_or(_nearest_cluster(previous_dists) != F.col("cluster_no"))

    centroids = np.array(initial_centroids, dtype=float)
    current_centroids = _centres_literal(centroids)
    n_tasks = get_parallelism(points.sparkSession)
    with cached(points.select(*features).repartition(n_tasks)) as coordinates:
        for iteration in range(max_iterations):
            previous_centroids, current_centroids = current_centroids, _centres_literal(
                centroids
            )
            assigned = coordinates.withColumns(
                {"now": current_centroids, "before": previous_centroids}
            )
            clusters = (
                assigned.withColumn("cluster_no", nearest)
                .groupBy("cluster_no")
                .agg(feature_means, any_reassigned)
            )
            changed = iteration == 0
            for cluster_no, centroid, has_new_members in clusters.collect():
                centroids[cluster_no - 1] = centroid
                changed |= has_new_members
            if not changed:
                break
    assigned = points.withColumns(
        {"now": current_centroids, "final": _centres_literal(centroids)}
    ).withColumn("cluster_no", nearest)
    distance = F.sqrt(F.element_at(final_dists, F.col("cluster_no")))
    return assigned.select(*points.columns, "cluster_no", distance.alias("distance"))


def _centres_literal(centroids: np.ndarray) -> Column:
    return F.lit(centroids.ravel().tolist())


def _squared_distances(
    features: Sequence[str], centroids_col: str, n_clusters: int
) -> Column:
    """Return an array of squared distances to each centroid in the flattened array column ``centroids_col``."""
    offsets = range(0, n_clusters * len(features), len(features))
    diffs = [
        [
            F.col(name) - F.col(centroids_col)[index]
            for index, name in enumerate(features, offset)
        ]
        for offset in offsets
    ]
    return F.array(
        *(sum(diff * diff for diff in centroid_diffs) for centroid_diffs in diffs)
    )


def _nearest_cluster(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int")


def customer_value_groups(order_lines: DataFrame) -> DataFrame:
    """Cluster customers into three segments by revenue, purchases and days active.

    Revenue and purchases are heavy-tailed, so both are log-scaled. Revenue uses the inverse
    hyperbolic sine, which handles the zero and negative values caused by returns.
    """
    output_columns = ["customer_id", "revenue", "purchases", "days_active"]
    customers = materialize(
        with_averages(customer_activity(order_lines)).select(*output_columns),
        "customers",
    )
    features = {
        "value": F.signum("revenue") * F.asinh(F.abs("revenue")),
        "frequency": F.log("purchases"),
        "tenure": F.col("days_active").cast("double"),
    }
    points = standardize(customers.withColumns(features), list(features))
    initial_centroids = [[z_score] * len(features) for z_score in (-1.0, 0.0, 1.0)]
    return k_means(points, list(features), initial_centroids).select(
        *output_columns, "cluster_no", "distance"
    )
