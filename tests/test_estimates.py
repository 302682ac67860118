"""Approximate results stay within their error bounds of the exact results."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, lit, nullif

from tests.builders import day, make_event, make_df, read_rows
from tests.compare import collect_sorted_rows
from viewtide.operators import requests, sketches
from viewtide.plans.daily import date_range
from viewtide.queries import estimates
from viewtide.schemas import STARTED


def approx_count(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2) if exact else 0


def users_by_day(data_dir) -> dict:
    users = defaultdict(set)
    for row in read_rows(data_dir, "movie_events"):
        users[row["event_date"]].add(row["user_id"])
    return users


def test_approx_daily_active_users(spark, data_dir):
    users = users_by_day(data_dir)
    expected = [
        (d, approx_count(len(users[d]))) for d in date_range(min(users), max(users))
    ]
    assert (
        collect_sorted_rows(estimates.approx_daily_active_users(spark, data_dir))
        == expected
    )


def test_approx_rolling_active_users(spark, data_dir):
    users = users_by_day(data_dir)

    def count_in_window(end_date, num_days):
        return approx_count(
            len(
                set().union(
                    *(users[end_date - timedelta(offset)] for offset in range(num_days))
                )
            )
        )

    expected = [
        (d, count_in_window(d, 7), count_in_window(d, 30))
        for d in date_range(min(users), max(users))
    ]
    assert (
        collect_sorted_rows(estimates.approx_rolling_active_users(spark, data_dir))
        == expected
    )


def test_stored_sketches_support_arbitrary_date_ranges(spark, warehouse):
    rows = [
        make_event("a", on=0),
        make_event("b", on=1),
        make_event("b", on=40),
        make_event("c", on=40),
    ]
    warehouse.user_sketches.replace(
        sketches.user_sketches(make_df(spark, "movie_events", rows))
    )
    for start, end, expected_users in ((1, 40, 2), (2, 39, 0)):
        result_df = sketches.estimate_users_between(
            warehouse.user_sketches.read(), day(start), day(end)
        )
        assert collect_sorted_rows(result_df) == [(expected_users,)]


def test_approx_top_movies(spark, data_dir):
    viewers_by_date = defaultdict(lambda: defaultdict(set))
    for row in read_rows(data_dir, "movie_events"):
        if row["event_type"] == STARTED:
            viewers_by_date[row["event_date"]][row["movie_id"]].add(row["user_id"])
    actual = collect_sorted_rows(estimates.approx_top_movies(spark, data_dir))
    for metric_date, viewers_by_movie in viewers_by_date.items():
        top_counts = {movie: count for d, _, movie, count in actual if d == metric_date}
        assert len(top_counts) == min(10, len(viewers_by_movie))
        assert list(top_counts) == sorted(
            top_counts, key=lambda movie: (-top_counts[movie], movie)
        )
        assert all(
            count == approx_count(len(viewers_by_movie[movie]))
            for movie, count in top_counts.items()
        )
        assert all(
            len(viewers_by_movie[m]) <= min(top_counts.values()) + 2
            for m in viewers_by_movie.keys() - top_counts.keys()
        )


def test_approx_cohort_retention(spark, data_dir):
    users = users_by_day(data_dir)
    first_start_dates = {}
    cohorts = defaultdict(set)
    for row in sorted(
        read_rows(data_dir, "movie_events"), key=lambda row: row["event_date"]
    ):
        if row["event_type"] == STARTED:
            cohorts[
                first_start_dates.setdefault(row["user_id"], row["event_date"])
            ].add(row["user_id"])
    actual = collect_sorted_rows(estimates.approx_cohort_retention(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (
            cohort_date,
            n,
            len(members),
            approx_count(len(members & users[cohort_date + timedelta(n)])),
        )
        for cohort_date, members in sorted(cohorts.items())
        for n in range(8)
    ]
    assert all(
        rate == pytest.approx(retained / size, abs=5.1e-5)
        for *_, size, retained, rate in actual
    )


def test_approx_latency_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "request_log"):
        if row["endpoint"] not in requests.EXCLUDED_PATHS:
            hour = row["ts"].replace(minute=0, second=0, microsecond=0)
            groups[row["job"], row["endpoint"], hour].append(row["duration_s"])
    actual = collect_sorted_rows(estimates.approx_latency_percentiles(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*key, len(groups[key])) for key in sorted(groups)
    ]
    for row in actual:
        durations, n = sorted(groups[row[:3]]), row[3]
        for q, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


@pytest.mark.parametrize("audience", [1, 4_000, 200_000])
def test_estimates_are_invariant_to_duplicates_order_and_partitioning(spark, audience):
    def estimate_users(num_copies, num_partitions):
        user_id = nullif((col("id") * 7919 % audience).cast("string"), lit("0"))
        events_df = spark.range(0, audience * num_copies, 1, num_partitions).select(
            coalesce(user_id, lit("")).alias("user_id"), lit(day(0)).alias("event_date")
        )
        sketches_df = sketches.user_sketches(events_df)
        [row] = collect_sorted_rows(
            sketches.active_users(sketches_df).join(
                sketches.estimate_rolling_users(sketches_df), "metric_date"
            )
        )
        return row[1:]

    assert (
        estimate_users(1, 1)
        == estimate_users(3, 7)
        == (pytest.approx(audience, rel=0.02),) * 3
    )
