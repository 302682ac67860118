"""Graph analytics and machine learning queries on viewing behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide.operators import graphs, recommendations, return_model, tiers
from viewtide.operators.versions import current_events
from viewtide.queries import clock
from viewtide.session import materialize
from viewtide.sources.inputs import read_input


def movie_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by their centrality in the graph of viewers' movie-to-movie transitions."""
    stored_events = read_input(spark, data_dir, "movie_events")
    return graphs.rank_movies_by_transitions(
        current_events(stored_events, "movie_id", "event_type", "event_ts")
    )


def linked_viewer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared sessions, so audiences can be counted by household."""
    return graphs.group_linked_viewers(read_input(spark, data_dir, "movie_events"))


def viewer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signed-in user's activity and model-assigned tier: casual, regular or core."""
    return tiers.assign_tiers(
        tiers.compute_viewer_activity(read_input(spark, data_dir, "movie_events"))
    )


def predict_week_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each viewer returns within a week of their first view."""
    stored_events = read_input(spark, data_dir, "movie_events")
    events = current_events(stored_events, "event_type")
    return return_model.predict_return(
        return_model.build_first_day_features(events, clock.today(stored_events))
    )


def recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per viewer, holding out their latest movie to measure the hit rate."""
    views = recommendations.get_first_starts(
        read_input(spark, data_dir, "movie_events")
    )
    training_views = recommendations.flag_holdout(views).filter(~col("held_out"))
    return recommendations.recommend_titles(materialize(training_views))
