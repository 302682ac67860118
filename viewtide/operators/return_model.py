"""Logistic regression model predicting whether a new viewer returns within a week of their first view."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from viewtide.operators.retention import MAX_DAY_NUMBER, viewer_days, with_cohort
from viewtide.schemas import FINISHED, LIKED, SEARCHED, STARTED
from viewtide.session import checkpoint_reliably

TRAIN, TEST, OPEN = "train", "test", "open"
FEATURE_EVENT_TYPES = {
    "starts": STARTED,
    "finishes": FINISHED,
    "likes": LIKED,
    "searches": SEARCHED,
}
REGULARIZATION = 0.01


def build_first_day_features(events: DataFrame, today: Column) -> DataFrame:
    """Build each viewer's ``features`` up to their cohort date, ``split`` and ``returned`` label.

    Cohorts whose first week is incomplete go in the open split and have a null label. The latest
    week of complete cohorts is held out, so test viewers are always newer than training viewers.
    """
    event_counts = (
        count_if(col("event_type") == event_type).alias(name)
        for name, event_type in FEATURE_EVENT_TYPES.items()
    )
    daily_activity = with_cohort(
        viewer_days(events, count("*").alias("events"), *event_counts)
    )
    day_number = col("day_number")

    def log1p_sum(name: str, condition: Column) -> Column:
        return log1p(F.sum(when(condition, col(name)).otherwise(0)))

    features = [
        log1p_sum(name, day_number == 0) for name in ("events", *FEATURE_EVENT_TYPES)
    ]
    cohort_age = datediff(today, "cohort_date")
    split = (
        when(cohort_age > 2 * MAX_DAY_NUMBER, TRAIN)
        .when(cohort_age > MAX_DAY_NUMBER, TEST)
        .otherwise(OPEN)
    )
    viewers = daily_activity.groupBy("user_id", "cohort_date").agg(
        array(*features, log1p_sum("events", day_number < 0)).alias("features"),
        F.max(day_number.between(1, MAX_DAY_NUMBER)).alias("returned"),
    )
    return viewers.withColumn("split", split).withColumn(
        "returned", when(col("split") != OPEN, col("returned"))
    )


def predict_return(features_df: DataFrame) -> DataFrame:
    """Predict each viewer's return ``probability`` with a model fitted on the training split only."""
    features_df = checkpoint_reliably(features_df)
    probability = _fit_model(features_df.filter(col("split") == TRAIN))
    return features_df.select(
        "user_id", "cohort_date", "split", "returned", probability.alias("probability")
    )


def _fit_model(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression, or a smoothed base rate if a class is missing."""
    num_viewers, num_returned = train_df.agg(count("*"), count_if("returned")).first()
    if num_returned in (0, num_viewers):
        return lit((num_returned + 1) / (num_viewers + 2))
    labeled_df = train_df.select(
        array_to_vector(col("features")).alias("features"),
        col("returned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(labeled_df)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
