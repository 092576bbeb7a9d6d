"""K-means clustering of cards by transaction type distribution."""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from swipeguard.operators.scoring import filter_scorable
from swipeguard.policy import CATEGORIES_BY_TYPE
from swipeguard.session import cached, run_in_parallel
from swipeguard.sources.folders import materialize

TYPES = tuple(CATEGORIES_BY_TYPE)
SEGMENT_SCHEMA = "segment INT, cards BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in TYPES
)
NUM_INITIALIZATIONS = 4
# Clustering has converged once every centroid is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 1e-3


def type_profiles(transactions: DataFrame) -> DataFrame:
    """Return each card's transaction count and the share of each type, ignoring unknown types."""
    filtered = filter_scorable(transactions).filter(
        F.col("transaction_type").isin(*TYPES)
    )
    by_card = (
        filtered.select("event_id", "card_id", "transaction_type")
        .distinct()
        .groupBy("card_id")
    )
    shares = [
        F.expr(f"count_if(transaction_type = '{name}') / count(*) AS {name}")
        for name in TYPES
    ]
    return by_card.agg(F.expr("count(*) AS transaction_count"), *shares)


def segment_cards(
    transactions: DataFrame, num_segments: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return each card's segment and squared distance to its centroid, and each segment's mean profile.

    Segments are numbered in order of their minimum ``card_id``.
    """
    profiles = materialize(type_profiles(transactions), "type-profiles")
    means = _fit_centroids(profiles, num_segments)
    while True:
        centroids, clustered = means, _with_nearest_centroid(profiles, means)
        clusters = _summarise_clusters(clustered)
        means = [[row[name] for name in TYPES] for row in clusters]
        if all(
            math.dist(centroids[row.cluster], mean) <= CONVERGENCE_TOLERANCE
            for row, mean in zip(clusters, means)
        ):
            break

    ordered_cluster_ids = F.lit([row.cluster for row in clusters]).cast("array<int>")
    segmented = clustered.withColumn(
        "segment",
        (F.array_position(ordered_cluster_ids, F.col("cluster")) - 1).cast("int"),
    )
    distance = F.get(_squared_distances(means), "segment").alias("squared_distance")
    assignments = segmented.select("card_id", "transaction_count", "segment", distance)
    segment_rows = [
        (segment, row.cards, *mean)
        for segment, (row, mean) in enumerate(zip(clusters, means))
    ]
    return assignments, transactions.sparkSession.createDataFrame(
        segment_rows, SEGMENT_SCHEMA
    )


def _squared_distances(centroids: list[list[float]]) -> Column:
    distance_exprs = (
        " + ".join(f"pow({name} - {value}D, 2)" for name, value in zip(TYPES, centroid))
        for centroid in centroids
    )
    return F.array(*map(F.expr, distance_exprs)).cast("array<double>")


def _with_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    nearest_sql = "int(array_position(distances, array_min(distances))) - 1 AS cluster"
    return profiles.withColumn("distances", _squared_distances(centroids)).selectExpr(
        "*", nearest_sql
    )


def _summarise_clusters(clustered: DataFrame) -> list[Row]:
    """Collect each cluster's card count and mean profile, sorted by minimum ``card_id``."""
    aggregates = [
        F.min("card_id").alias("first_card"),
        F.count("*").alias("cards"),
        *(F.avg(t).alias(t) for t in TYPES),
    ]
    return sorted(
        clustered.groupBy("cluster").agg(*aggregates).collect(),
        key=lambda row: row.first_card,
    )


def _fit_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on the distinct profiles, weighted by card count, and keep the best of several initializations."""
    distinct_profiles = (
        profiles.groupBy(*TYPES)
        .count()
        .withColumn("features", array_to_vector(F.array(*TYPES)))
    )
    with cached(distinct_profiles):
        sample = distinct_profiles.select(*TYPES).take(num_segments + 1)
        if len(sample) <= num_segments:
            return [list(profile) for profile in sample]

        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=num_segments,
                weightCol="count",
                maxIter=100,
                tol=CONVERGENCE_TOLERANCE,
                seed=seed,
            ).fit(distinct_profiles)

        # An initialization can leave a cluster empty. Skip those models, retrying with new seeds if needed.
        for first_seed in count(0, NUM_INITIALIZATIONS):
            models = run_in_parallel(
                profiles.sparkSession,
                *(
                    partial(fit, seed)
                    for seed in range(first_seed, first_seed + NUM_INITIALIZATIONS)
                ),
            )
            for model in sorted(models, key=lambda model: model.summary.trainingCost):
                if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
                    return [centroid.tolist() for centroid in model.clusterCenters()]
