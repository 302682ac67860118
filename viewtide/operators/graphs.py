"""Graph algorithms: PageRank over movie transitions and connected components of viewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from viewtide.operators.skew import lookup_join
from viewtide.operators.viewing import count_movie_transitions
from viewtide.schemas import GUEST_USER_ID, STARTED
from viewtide.session import checkpoint_reliably, materialize

DAMPING_FACTOR = 0.85
STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 60


def rank_movies_by_transitions(events: DataFrame) -> DataFrame:
    """Compute each started movie's PageRank and inflow over viewers' movie-to-movie transitions."""
    start_events = events.filter(col("event_type") == STARTED)
    start_events = materialize(start_events.select("user_id", "event_ts", "movie_id"))
    movies = start_events.select(col("movie_id").alias("node")).distinct()
    return compute_page_rank(
        movies, count_movie_transitions(start_events)
    ).withColumnRenamed("node", "movie_id")


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` and ``inflow`` (weighted in-degree).

    ``edges`` has columns ``source``, ``target`` and ``weight``. The teleport score added to each
    node is recomputed only at checkpoints, which converges to the same result and keeps the
    iterations in between to plain joins and sums. Iteration stops once a step's L1 change is at
    most ``tolerance`` times the total score.
    """
    transitions = materialize(_compute_transition_probabilities(nodes, edges))
    score = col("score")
    scores = nodes.withColumn("score", lit(1.0))
    teleport_score = 1 - DAMPING_FACTOR
    for _ in range(MAX_CHECKPOINTS):
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = propagate_scores(transitions, scores, teleport_score)
        scores = checkpoint_reliably(scores)
        teleport_mass = when(col("dead_end"), score).otherwise(
            score * (1 - DAMPING_FACTOR)
        )
        teleport_score, total, delta = scores.agg(
            avg(teleport_mass), F.sum(score), F.sum(F.abs(score - col("before")))
        ).first()
        if total is None or delta <= tolerance * total:
            return scores.select("node", (score / lit(total)).alias("score"), "inflow")
    raise RuntimeError(f"the scores did not settle to within {tolerance}")


def _compute_transition_probabilities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each edge's damped transition probability as ``chance``.

    The probability is null for dangling nodes, which always teleport. Every node also gets a
    zero-weight self-loop so that nodes with no incoming edges are not dropped.
    """
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0 AS weight")
    all_edges = materialize(edges.unionByName(self_loops))
    outflows = all_edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    probability = DAMPING_FACTOR * try_divide("weight", "outflow")
    return lookup_join(all_edges, outflows, "source", "inner").withColumn(
        "chance", probability
    )


def propagate_scores(
    transitions: DataFrame, scores: DataFrame, teleport_score: float
) -> DataFrame:
    """Run one PageRank iteration. A high-degree node's edges can be split across many tasks."""
    is_self_loop = col("source") == col("target")
    contributions = lookup_join(
        transitions, scores.withColumnRenamed("node", "source"), "source", "inner"
    )
    return contributions.groupBy(col("target").alias("node")).agg(
        (zeroifnull(F.sum(col("score") * col("chance"))) + teleport_score).alias(
            "score"
        ),
        F.max(when(is_self_loop, col("score"))).alias("before"),
        F.max(is_self_loop & col("chance").isNull()).alias("dead_end"),
        F.sum("weight").alias("inflow"),
    )


def group_linked_viewers(raw_events: DataFrame) -> DataFrame:
    """Group signed-in users who are directly or transitively connected through shared sessions."""
    signed_in = raw_events.filter(col("user_id") != GUEST_USER_ID)
    session_users = (
        signed_in.filter(col("session_id") != "")
        .select("session_id", "user_id")
        .distinct()
    )
    session_stats = session_users.groupBy("session_id").agg(
        F.min("user_id").alias("low"), count("*").alias("n")
    )
    shared_sessions = lookup_join(
        session_users, session_stats.filter(col("n") > 1), "session_id", "inner"
    )
    edges = (
        shared_sessions.select(col("user_id").alias("high"), "low")
        .filter("high != low")
        .distinct()
    )
    components = find_connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        signed_in.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select(
            "user_id",
            coalesce("component", "user_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``edges(high, low)`` until every node points to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which takes a logarithmic
    number of iterations even for a long chain and never collects a node's adjacency list.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    ``edges(high, low)`` must point from the larger node to the smaller.
    """
    edges = contract_to_stars(edges)
    roots = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    leaves = lookup_join(edges, roots, "low", "inner").select("high", "low", "size")
    return leaves.union(roots.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def _get_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _get_min_neighbours(edges, "high"), "high", "inner")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()
