"""Test the daily metrics on small inputs with hand-computed expected results."""

from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, lit

from tests.builders import amended, day, make_event, make_df
from tests.compare import collect_sorted_rows
from viewtide.functions.numbers import floor_div, rounded_ratio
from viewtide.operators import daily, panels, retention, viewing
from viewtide.operators.versions import current_events, get_latest_versions, scan_events
from viewtide.schemas import FINISHED, LIKED, PAUSED, RESUMED, SEARCHED, STARTED


@pytest.fixture
def events(spark):
    return lambda *rows: current_events(make_df(spark, "movie_events", list(rows)))


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs_df = spark.range(-32_000, 32_000).selectExpr(
        "id div 200 AS a", "pmod(id, 200) AS b"
    )
    for a, b, ratio in collect_sorted_rows(
        pairs_df.select("*", rounded_ratio(col("a"), col("b"), 4))
    ):
        assert ratio == (float(round(Fraction(a, b), 4)) if b else 0)


def test_floor_div_is_exact_at_int64_bounds(spark):
    numbers = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    numbers_df = spark.range(1).select(explode(lit(numbers)).alias("n"))
    assert collect_sorted_rows(numbers_df.select("n", floor_div(col("n"), 1000))) == [
        (n, n // 1000) for n in numbers
    ]


def test_deduplication_keeps_latest_arrival_and_breaks_ties_by_content(events):
    original = make_event(event_id="a", movie_id="z")
    tied = make_event(event_id="b", progress_seconds=None)
    events_df = events(
        amended(original, movie_id="a"),
        original,
        tied,
        tied | {"progress_seconds": -5},
        tied,
    )
    assert collect_sorted_rows(
        events_df, "event_id", "movie_id", "progress_seconds", "versions"
    ) == [
        ("a", "a", 0, 2),
        ("b", "m", -5, 3),
    ]


def test_deduplication_key_includes_date_and_user(events):
    events_df = events(
        make_event(event_id="a"),
        make_event(event_id="a", on=1),
        make_event("U", event_id="a"),
    )
    assert events_df.count() == 3


def test_column_projection_selects_same_version(spark):
    row = make_event(movie_id="a", event_type=STARTED)
    versions_df = make_df(
        spark, "movie_events", [row, row | {"movie_id": "b", "event_type": LIKED}]
    )
    assert collect_sorted_rows(
        current_events(versions_df, "event_type"), "event_type"
    ) == [(LIKED,)]


def test_get_latest_versions_accepts_custom_key_and_version_columns(spark):
    ranks_df = spark.sql(
        "VALUES (1, 'z', 5), (1, 'new', 6), (2, 'only', 1) AS t(rank, movie, run)"
    )
    assert collect_sorted_rows(get_latest_versions(ranks_df, ["rank"], ["run"])) == [
        (1, "new", 6, 2),
        (2, "only", 1, 1),
    ]


def test_scan_excludes_superseded_versions(spark):
    superseded = make_event()
    current = make_event(event_id="kept")
    versions_df = make_df(
        spark,
        "movie_events",
        [superseded, amended(superseded, event_type=LIKED), current, make_event(on=1)],
    )
    assert collect_sorted_rows(
        scan_events(versions_df, [day(0)], ["event_id"], [STARTED])
    ) == [("kept",)]


def test_finish_with_null_progress_counts_toward_conversion_but_not_watch_time(events):
    finish_events = [
        make_event(event_type=FINISHED, progress_seconds=seconds)
        for seconds in (100, None)
    ]
    assert collect_sorted_rows(daily.totals(events(make_event(), *finish_events))) == [
        (day(0), 1, 1, 2, 2.0, 100.0, 1)
    ]


def test_conversion_is_zero_on_days_without_events_or_starts(events):
    events_df = events(make_event(event_type=FINISHED), make_event(on=2))
    assert collect_sorted_rows(
        daily.fill_missing_dates(
            daily.conversion(events_df), daily.build_calendar(events_df)
        )
    ) == [
        (day(0), 0, 1, 0.0),
        (day(1), 0, 0, 0.0),
        (day(2), 1, 0, 0.0),
    ]


def test_top_movies_counts_distinct_users_and_breaks_ties_by_id(events):
    top_movies_df = daily.top_movies(
        events(*(make_event(movie_id=movie_id) for movie_id in "bbbac")), top_n=2
    )
    assert collect_sorted_rows(top_movies_df) == [
        (day(0), 1, "a", 1),
        (day(0), 2, "b", 1),
    ]


def test_cohort_entry_requires_start_event_but_any_event_counts_as_retained(events):
    events_df = events(
        make_event(event_type=LIKED),
        make_event(on=1),
        make_event(event_type=SEARCHED, on=2),
    )
    retention_df = retention.compute_cohort_retention(retention.viewer_days(events_df))
    assert collect_sorted_rows(retention_df) == [
        (day(1), n, 1, int(n < 2), float(n < 2)) for n in range(8)
    ]


def test_retention_heatmap_formats_rates_as_percentages(events):
    last_active_days = {"a": 0, "b": 2, "c": 5}
    events_df = events(
        *(
            make_event(user, on=n)
            for user, last_day in last_active_days.items()
            for n in range(last_day + 1)
        )
    )
    heatmap_df = panels.build_retention_heatmap(
        retention.compute_cohort_retention(retention.viewer_days(events_df))
    )
    assert collect_sorted_rows(heatmap_df) == [
        ("2026-01-01", "100%", "66.7%", "66.7%", "33.3%", "33.3%", "33.3%", "0%", "0%")
    ]


def test_paused_seconds_only_counts_pauses_immediately_followed_by_resume(events):
    transitions = [
        (RESUMED, 1),
        (PAUSED, 5),
        (PAUSED, 10),
        (RESUMED, 7210),
        (RESUMED, 7300),
    ]
    transitions += [(RESUMED, 8000), (PAUSED, 8000), (RESUMED, 9000)]
    sessions_df = viewing.summarize_sessions(
        events(
            *(
                make_event(event_type=event_type, second=s)
                for event_type, s in transitions
            )
        )
    )
    assert collect_sorted_rows(sessions_df, "movie_id", "pauses", "paused_seconds") == [
        (None, 3, 7200.0)
    ]
