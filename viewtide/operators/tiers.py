"""Segment viewers into three engagement tiers with k-means.

Clustering runs on distinct activity profiles, weighted by user count. It is initialized from
event-count tertiles, so it is deterministic and never worse than that initial split.
Each iteration is a single aggregation that returns the three centroids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    stddev_pop,
    struct,
)

from viewtide.operators.versions import EVENT_KEY
from viewtide.schemas import GUEST_USER_ID
from viewtide.session import checkpoint_reliably

TIERS = ("casual", "regular", "core")
FEATURE_COLUMNS = ("active_days", "events", "span_days")
# K-means has converged when at most this fraction of users is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 100

Centroids = Sequence[Sequence[float]]


def compute_viewer_activity(events: DataFrame) -> DataFrame:
    """Count each signed-in user's active days, distinct events and days from first to last activity."""
    distinct_events = (
        events.filter(col("user_id") != GUEST_USER_ID).select(*EVENT_KEY).distinct()
    )
    return distinct_events.groupBy("user_id").agg(
        count_distinct("event_date").alias("active_days"),
        count("*").alias("events"),
        datediff(F.max("event_date"), F.min("event_date")).alias("span_days"),
    )


def assign_tiers(activity: DataFrame) -> DataFrame:
    """Add a ``tier`` to the output of ``compute_viewer_activity``, ranking tiers by mean active days."""
    activity = checkpoint_reliably(activity)
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    means, stddevs, tertiles = activity.agg(
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
        percentile_approx("events", [1 / 3, 2 / 3]),
    ).first()
    if tertiles is None:
        return activity.withColumn("tier", lit(TIERS[0]))
    scaled_features = array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(log_features, means, stddevs)
        )
    )
    initial_assignment = sum(
        (col("events") > cutoff).cast("int") for cutoff in tertiles
    )
    profiles = checkpoint_reliably(
        activity.groupBy(*FEATURE_COLUMNS).count().withColumn("point", scaled_features)
    )
    centroids, clusters = _fit_kmeans(profiles, initial_assignment)
    sorted_clusters = sorted(
        clusters, key=lambda cluster: (cluster.active_days, cluster.mean)
    )
    tier_by_cluster = map_from_arrays(
        lit([c.cluster for c in sorted_clusters]),
        lit(list(TIERS[: len(sorted_clusters)])),
    )
    return activity.withColumn("point", scaled_features).select(
        *activity.columns,
        tier_by_cluster[_nearest_centroid(centroids)["cluster"]].alias("tier"),
    )


def _fit_kmeans(
    profiles: DataFrame, initial_assignment: Column
) -> tuple[Centroids, list[Row]]:
    """Run k-means until convergence and return the centroids and their cluster summaries."""
    centroids, assignment = None, initial_assignment
    clusters = _summarize_clusters(profiles, initial_assignment, initial_assignment)
    for _ in range(MAX_ITERATIONS):
        new_centroids = _reseed_empty_clusters(
            profiles, [cluster.mean for cluster in clusters]
        )
        new_assignment = _nearest_centroid(new_centroids)["cluster"]
        new_clusters = _summarize_clusters(profiles, new_assignment, assignment)
        num_reassigned = sum(c.moved for c in new_clusters)
        num_users = sum(c.users for c in new_clusters)
        if (
            centroids
            and len(new_clusters) <= len(clusters)
            and num_reassigned <= CONVERGENCE_TOLERANCE * num_users
        ):
            return centroids, clusters
        centroids, assignment, clusters = new_centroids, new_assignment, new_clusters
    raise RuntimeError(f"the tiers did not settle in {MAX_ITERATIONS} passes")


def _summarize_clusters(
    profiles: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    user_count = col("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * user_count) / F.sum(user_count)

    assigned_profiles = profiles.withColumns(
        {"cluster": assignment, "previous": previous_assignment}
    )
    return sorted(
        assigned_profiles.groupBy("cluster")
        .agg(
            array(
                *(
                    weighted_mean(col("point")[axis])
                    for axis in range(len(FEATURE_COLUMNS))
                )
            ).alias("mean"),
            weighted_mean(col("active_days")).alias("active_days"),
            F.sum(user_count).alias("users"),
            F.sum(user_count * (col("cluster") != col("previous")).cast("int")).alias(
                "moved"
            ),
        )
        .collect()
    )


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Add a centroid for each empty cluster, using the profile farthest from its nearest centroid."""
    while len(centroids) < len(TIERS):
        distance = _nearest_centroid(centroids)["distance"].alias("distance")
        farthest = profiles.agg(F.max(struct(distance, "point"))).first()[0]
        if farthest.distance < 1e-18:
            break
        centroids = [*centroids, farthest.point]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the ``cluster`` nearest to the ``point`` column and its squared ``distance``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow(point[{axis}] - double('{coord!r}'), 2)"
            for axis, coord in enumerate(centroid)
        )
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster_id} AS cluster)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")
