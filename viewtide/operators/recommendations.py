"""Title recommendations from preference clusters, modelled as a mixture of multinomials.

Each cluster is a probability distribution over titles, fitted to all user-title pairs with
expectation-maximisation (EM). Users are recommended the most probable unseen titles in their
cluster. The cost is linear in the number of pairs, as no item-item matrix or full user-item score
matrix is built. Partial aggregation reduces hot user and title keys before each shuffle, and
skewed joins on those keys can be split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    equal_null,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from viewtide.functions.numbers import inclusive_range
from viewtide.operators.skew import (
    logarithmic_bin,
    lookup_join,
    with_chunked_row_number,
)
from viewtide.schemas import STARTED
from viewtide.session import materialize

NUM_RECOMMENDATIONS = 10
NUM_CLUSTERS = 8
NUM_ITERATIONS = 4
# Smoothing prior: pseudo-views added to each cluster in proportion to overall title popularity.
PRIOR_VIEWS = 20
RANKS_PER_PAGE = 1024


def get_first_starts(events: DataFrame) -> DataFrame:
    """Return the earliest start time for each user and title."""
    starts = events.filter(col("event_type") == STARTED)
    return starts.groupBy("user_id", "movie_id").agg(
        F.min("event_ts").alias("event_ts")
    )


def flag_holdout(views: DataFrame, min_titles: int = 3) -> DataFrame:
    """Flag the latest title as ``held_out`` for each user with at least ``min_titles`` titles."""
    latest_title = when(
        count("*") >= min_titles, F.max(struct("event_ts", "movie_id"))["movie_id"]
    )
    latest_by_user = views.groupBy("user_id").agg(latest_title.alias("latest"))
    joined = lookup_join(views, latest_by_user, "user_id", "inner")
    return joined.withColumn("held_out", equal_null("movie_id", "latest")).drop(
        "latest"
    )


def fit_preference_clusters(
    views: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_iterations: int = NUM_ITERATIONS,
) -> DataFrame:
    """Fit the clusters and return each title's per-cluster probabilities as ``chances``.

    Clusters are seeded with the viewers of the most popular titles, so the fit is deterministic.
    """
    top_titles = (
        views.groupBy("movie_id")
        .count()
        .orderBy(desc("count"), "movie_id")
        .take(num_clusters)
    )
    seeds = [col("movie_id") == title.movie_id for title in top_titles] or [lit(False)]
    initial_likelihoods = array(
        *(count_if(seed).cast("double") for seed in seeds)
    ).alias("leanings")
    user_likelihoods = views.groupBy("user_id").agg(
        count("*").alias("titles"), initial_likelihoods
    )
    title_probs = _estimate_title_probabilities(views, user_likelihoods, len(seeds))
    for _ in range(num_iterations - 1):
        title_probs = _estimate_title_probabilities(
            views,
            _estimate_user_likelihoods(views, title_probs, len(seeds)),
            len(seeds),
        )
    return title_probs


def recommend_titles(
    views: DataFrame, top_n: int = NUM_RECOMMENDATIONS, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Recommend to each user the ``top_n`` most probable unseen titles in their cluster."""
    title_probs = fit_preference_clusters(views, num_clusters)
    cluster_index = array_position("leanings", array_max("leanings")) - 1
    # Take top_n plus the user's title count, so enough candidates remain after dropping seen ones.
    user_clusters = _estimate_user_likelihoods(views, title_probs, num_clusters).select(
        "user_id", cluster_index.alias("group"), (col("titles") + top_n).alias("depth")
    )
    page_start = col("first")
    max_rank = col("depth")
    pages = user_clusters.withColumn(
        "first", explode(inclusive_range(lit(1), max_rank, RANKS_PER_PAGE))
    )
    candidate_ranks = explode(
        inclusive_range(page_start, least(page_start + RANKS_PER_PAGE - 1, max_rank), 1)
    )
    candidates = lookup_join(
        pages.withColumn("place", candidate_ranks),
        _rank_titles(title_probs),
        ["group", "place"],
        "inner",
    )
    unseen = candidates.join(views, ["user_id", "movie_id"], "left_anti")
    # Spark applies the rank limit before the shuffle, so no task receives all of a user's rows.
    rank = (
        row_number().over(Window.partitionBy("user_id").orderBy("place")).alias("rank")
    )
    return unseen.select("user_id", rank, "movie_id", "score").filter(
        col("rank") <= top_n
    )


def _estimate_user_likelihoods(
    views: DataFrame, title_probs: DataFrame, num_clusters: int
) -> DataFrame:
    """E-step: compute each user's ``titles`` count and relative cluster likelihoods (``leanings``)."""
    log_probs = title_probs.select(
        "movie_id", transform("chances", lambda p: log(p)).alias("logs")
    )
    # Drop the trailing nulls that appear when there are fewer titles than requested clusters.
    log_likelihoods = array_compact(_sum_vectors(col("logs"), num_clusters))
    users = lookup_join(views, log_probs, "movie_id", "inner").groupBy("user_id")
    users = users.agg(count("*").alias("titles"), log_likelihoods.alias("fits"))
    return users.withColumn(
        "leanings", transform("fits", lambda x: exp(x - array_max("fits")))
    )


def _estimate_title_probabilities(
    views: DataFrame, user_likelihoods: DataFrame, num_clusters: int
) -> DataFrame:
    """M-step: estimate each title's per-cluster probabilities from soft-assigned views.

    Each view is down-weighted by the square root of its user's title count.
    """
    likelihood_sum = aggregate("leanings", lit(0.0), lambda acc, x: acc + x)
    normalizer = greatest(likelihood_sum, lit(1.0)) * sqrt("titles")
    user_weights = user_likelihoods.select(
        "user_id", transform("leanings", lambda x: x / normalizer).alias("weights")
    )
    titles = lookup_join(views, user_weights, "user_id", "inner").groupBy("movie_id")
    titles = materialize(
        titles.agg(
            count("*").alias("views"),
            _sum_vectors(col("weights"), num_clusters).alias("weights"),
        )
    )
    total_views, cluster_totals = titles.agg(
        F.sum("views"), _sum_vectors(col("weights"), num_clusters)
    ).first()
    prior = PRIOR_VIEWS * col("views") / lit(total_views)
    cluster_totals = lit(cluster_totals).cast("array<double>")
    probabilities = zip_with(
        "weights",
        cluster_totals,
        lambda weight, total: (weight + prior) / (total + PRIOR_VIEWS),
    )
    return titles.select("movie_id", probabilities.alias("chances"))


def _rank_titles(title_probs: DataFrame) -> DataFrame:
    """Compute each title's ``score`` and rank (``place``) within each cluster (``group``).

    Scores are rounded so that floating-point summation order cannot affect ties. Ties are broken
    by a hash bucket, which also splits the long tail of equally rare titles into chunks.
    """
    scored = title_probs.select(
        "movie_id", posexplode("chances").alias("group", "score")
    )
    scored = scored.withColumn("score", F.round("score", 12))
    negated_score = -col("score")
    tiebreak_chunk = struct(
        negated_score.alias("falling"), pmod(F.hash("movie_id"), lit(256)).alias("lot")
    )
    return with_chunked_row_number(
        scored,
        ["group"],
        ["movie_id"],
        [logarithmic_bin(negated_score), tiebreak_chunk],
        "place",
    )


def _sum_vectors(vectors: Column, length: int) -> Column:
    return array(*(F.sum(get(vectors, i)) for i in range(length)))
