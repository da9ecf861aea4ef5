"""Cluster repository creators by their distribution of event types."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from sproutline.functions.events import ISSUES, PUSH, WATCH, has_type
from sproutline.operators.events import flatten
from sproutline.scratch import materialize, materialize_with_count

SHARE_COLUMNS = ("creation_share", "push_share", "issues_share", "watch_share")

_MAX_STARTS = 20


def creator_points(events: DataFrame) -> DataFrame:
    """Return each creator's event count and shares of creation, push, issues and watch events."""
    conditions = (col("is_creation"), has_type(PUSH), has_type(ISSUES), has_type(WATCH))
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for condition, name in zip(conditions, SHARE_COLUMNS)
    ]
    return (
        flatten(events)
        .filter("actor_id is not null")
        .groupBy("actor_id")
        .agg(count("*").alias("n_events"), *shares)
        .filter("creation_share > 0")
    )


def cluster_points(points: DataFrame, k: int = 4, n_init: int = 2) -> DataFrame:
    """Add a ``cluster_id`` by k-means on the shares, keeping the best of ``n_init`` runs.

    Most accounts have few events, so many points are identical. The model is fitted on the distinct
    points, weighted by account count, which has the same optimum at a fraction of the cost.
    """
    points = materialize(points, "creator-points")
    weighted = points.groupBy(*SHARE_COLUMNS).agg(count("*").alias("weight"))
    distinct_points, n_distinct = materialize_with_count(weighted, "distinct-points")
    if n_distinct <= k:
        centroids = sorted(distinct_points.select(*SHARE_COLUMNS).take(k))
    else:
        centroids = sorted(
            map(tuple, _fit_best_model(distinct_points, k, n_init).clusterCenters())
        )
    return points.withColumn("cluster_id", _nearest_centroid(centroids))


def _fit_best_model(distinct_points: DataFrame, k: int, n_init: int) -> KMeansModel:
    """Return the lowest-cost model of up to ``n_init`` runs, not counting any with an empty cluster."""
    training = distinct_points.select(
        array_to_vector(array(*SHARE_COLUMNS)).alias("features"), "weight"
    )
    models = []
    for seed in range(_MAX_STARTS):
        # The default initialization can find fewer than k centroids on very small datasets.
        init_mode = "k-means||" if seed < n_init else "random"
        kmeans = KMeans(
            k=k, seed=seed, weightCol="weight", initMode=init_mode, maxIter=100
        )
        model = kmeans.fit(training)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            models.append(model)
        if len(models) == n_init:
            break
    if not models:
        raise RuntimeError(f"No start gave {k} clusters")
    return min(models, key=lambda model: model.summary.trainingCost)


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    distances = array(
        *(
            sum((col(s) - float(c)) ** 2 for s, c in zip(SHARE_COLUMNS, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
