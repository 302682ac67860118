"""Tests for product metrics and published tables, using small inputs and hand-computed results."""

import pytest

from tests.builders import amended, at, day, make_event, make_mart_row
from tests.compare import assert_rows_equal, collect_sorted_rows
from viewtide.queries import facts, product, publishing
from viewtide.schemas import FINISHED, LIKED, STARTED


@pytest.fixture
def week():
    """Return events for two users who both start a view on day 0.

    User "a" has two finish events on day 1; user "b" has like events on days 7 and 8.
    """
    return [
        make_event("a"),
        make_event("b", device_type="MOBILE"),
        make_event("a", FINISHED, on=1, progress_seconds=7),
        make_event("a", FINISHED, on=1, progress_seconds=None),
        make_event("b", LIKED, on=7),
        make_event("b", LIKED, on=8),
    ]


def test_daily_volume_deduplicates_by_event_id_user_and_date(ask):
    event = make_event("a")
    rows = [
        event,
        event,
        amended(event),
        event | {"user_id": "A"},
        event | {"event_date": day(2)},
    ]
    assert collect_sorted_rows(ask(product.daily_volume, movie_events=rows)) == [
        (day(0), 2, 2),
        (day(2), 1, 1),
    ]


def test_audience_growth_counts_churn_on_empty_day_and_later_reactivation(ask):
    rows = [
        make_event("a"),
        make_event("b"),
        make_event("a", on=1),
        make_event("b", on=3),
        make_event("c", on=3),
    ]
    assert collect_sorted_rows(ask(product.audience_growth, movie_events=rows)) == [
        (day(0), 2, 2, 0, 0, 0),
        (day(1), 1, 0, 1, 0, 1),
        (day(2), 0, 0, 0, 0, 1),
        (day(3), 2, 1, 0, 1, 0),
    ]


def test_cohort_activity_includes_days_before_first_view(ask):
    rows = [
        make_event("a", LIKED),
        make_event("a", on=2),
        make_event("a", on=2),
        make_event("never", LIKED),
    ]
    assert collect_sorted_rows(ask(product.cohort_activity, movie_events=rows)) == [
        (day(2), day(0), LIKED, 1, 1),
        (day(2), day(2), STARTED, 2, 1),
    ]


def test_first_device_retention_breaks_ties_alphabetically_and_excludes_current_day(
    ask,
):
    rows = [
        make_event("a"),
        make_event("a", device_type="MOBILE"),
        make_event("a", LIKED, on=1),
    ]
    rows += [make_event("b", on=1, device_type="MOBILE"), make_event("b", LIKED, on=2)]
    assert collect_sorted_rows(
        ask(product.retention_by_first_device, movie_events=rows)
    ) == [
        ("MOBILE", 0, 2, 2, 1.0),
        ("MOBILE", 1, 1, 1, 1.0),
        *(("MOBILE", day_number, 0, 0, None) for day_number in range(2, 8)),
    ]


def test_play_completion_requires_finish_at_or_after_start(ask):
    rows = [
        make_event("a", second=5),
        make_event("a", FINISHED, second=5, progress_seconds=10),
        make_event("a", second=5, session_id=""),
        make_event("a", FINISHED, second=4, session_id="", progress_seconds=13),
        make_event("b", LIKED),
        make_event("b", LIKED, movie_id="unstarted"),
    ]
    assert collect_sorted_rows(ask(product.movie_scorecard, movie_events=rows)) == [
        ("m", 1, 1, 2, 1, 0.5, 11.5)
    ]


def test_device_share_is_case_sensitive(ask):
    rows = [make_event(device_type=device) for device in ("TV", "TV", "TV", "tv")]
    assert collect_sorted_rows(ask(product.device_share, movie_events=rows)) == [
        ("TV", 3, 75),
        ("tv", 1, 25),
    ]


def test_top_movies_overall_ignores_days_outside_daily_top_ten(ask):
    rows = [make_event(movie_id=movie_id) for movie_id in "abcdefghijk"]
    rows += [make_event(user, on=1, movie_id="k") for user in "uuv"]
    assert collect_sorted_rows(ask(product.top_movies_overall, movie_events=rows)) == [
        (1, "k", 2),
        *((rank, movie_id, 1) for rank, movie_id in enumerate("abcdefghi", 2)),
    ]


def test_metric_series_uses_utc_midnight_and_returns_zero_for_zero_denominator(
    ask, week
):
    points = collect_sorted_rows(ask(product.metric_series, movie_events=week))
    assert [point for point in points if point[1] == at(days=1)] == [
        ("avg_watch_seconds", at(days=1), 7),
        ("conversion_rate", at(days=1), 0),
        ("dau", at(days=1), 1),
    ]


def test_retention_series_counts_only_day_one_and_day_seven(ask, week):
    assert collect_sorted_rows(
        ask(product.retention_series, movie_events=[*week, make_event("a", on=8)])
    ) == [
        ("retention_d1", at(), 0.5),
        ("retention_d7", at(), 0.5),
    ]


def test_product_dashboard_returns_expected_points(ask, week):
    points = collect_sorted_rows(
        ask(publishing.refresh_product_dashboard, movie_events=week)
    )
    assert len(points) == 4 * 3 + 8 + 1 + 2
    assert set(points) >= {
        ("dau", "2026-01-01", at(), 2),
        ("retention_d0", "2026-01-01", at(), 1),
        ("retention_d6", "2026-01-01", at(), 0),
        ("top_movies", "m", None, 2),
        ("devices", "TV", None, 5),
    }


def test_quality_audit_distinguishes_duplicates_from_updates_and_floors_delays(ask):
    redelivered_event = make_event()
    updated_event = make_event()
    rows = [redelivered_event, amended(redelivered_event, inserted_at=at(days=1))]
    rows += [updated_event, amended(updated_event, progress_seconds=None)]
    rows += [
        make_event(
            event_type="liked", on=1, event_ts=at(0.5, 2), inserted_at=at(86_399, 1)
        )
    ]
    assert collect_sorted_rows(ask(facts.event_quality_audit, movie_events=rows)) == [
        (day(0), 4, 2, 1, 1, 86_400, 0, 0, 1),
        (day(1), 1, 0, 0, 0, -2, 1, 1, 0),
    ]


def test_drift_check_treats_numeric_string_as_missing(ask):
    mart_rows = [
        make_mart_row(0, "dau", 1.0),
        make_mart_row(0, "started", "1"),
        make_mart_row(0, "finished", 2),
    ]
    assert collect_sorted_rows(
        ask(
            publishing.mart_drift_check,
            movie_events=[make_event()],
            metric_mart=mart_rows,
        )
    ) == [
        (day(0), "dau", 1, 1, "equal"),
        (day(0), "finished", 0, 2, "differs"),
        (day(0), "started", 1, None, "missing"),
    ]


def test_read_mart_metrics_explodes_only_arrays_of_non_empty_objects(ask):
    values = {
        "a": [{"n": 1, "s": "2"}, {"n": None}],
        "b": [{"n": 1}, {}],
        "c": [],
        "d": 0,
    }
    mart_rows = [make_mart_row(0, name, value) for name, value in values.items()]
    assert_rows_equal(
        ask(publishing.read_mart_metrics, metric_mart=mart_rows).drop("metric_date"),
        [
            ("a", 1, "n", 1.0, None),
            ("a", 1, "s", None, "2"),
            ("a", 2, "n", None, None),
            ("b", 0, "", None, None),
            ("c", 0, "", None, None),
            ("d", 0, "", 0.0, None),
        ],
    )


def test_wide_view_requires_integer_dau_and_exact_metric_name(ask):
    mart_rows = [
        make_mart_row(0, "dau", 12.0),
        make_mart_row(5, "dau", 1.5),
        make_mart_row(5, "conversion_rate", 0),
    ]
    mart_rows += [make_mart_row(5, "DAU", 3) | {"computed_at": at(days=9)}]
    assert collect_sorted_rows(
        ask(publishing.daily_metrics_wide, metric_mart=mart_rows)
    ) == [
        (day(0), 12, None, None, at(days=1), 2),
        (day(5), None, None, 0, at(days=9), 1),
    ]


def test_latest_days_returns_last_seven_stored_dates_despite_gaps(ask):
    mart_rows = [make_mart_row(2 * n, "dau", n) for n in range(8)]
    assert collect_sorted_rows(
        ask(publishing.latest_days, metric_mart=mart_rows), "dau"
    ) == list(zip(range(1, 8)))


def test_registry_merge_compares_against_latest_version(ask):
    versions = [
        ("same", 3, 0),
        ("late", 1, 0),
        ("late", 5, 1),
        ("tied", 2, 0),
        ("tied", 9, 0),
    ]
    registry_rows = [
        {"user_id": user, "first_date": day(offset), "computed_at": at(second)}
        for user, offset, second in versions
    ]
    rows = [make_event(user, on=3) for user in ("same", "late", "tied", "new")]
    merged_df = ask(
        publishing.merge_user_registry, movie_events=rows, user_registry=registry_rows
    )
    assert collect_sorted_rows(merged_df) == [
        ("late", day(3), "updated"),
        ("new", day(3), "inserted"),
        ("same", day(3), "kept"),
        ("tied", day(2), "kept"),
    ]


def test_day_is_not_stale_when_successful_run_starts_at_last_ingestion_time(ask):
    runs = [
        {
            "run_id": offset,
            "target_date": day(offset),
            "started_at": at(second, offset),
            "status": status,
        }
        for offset, second, status in [
            (0, 0, "success"),
            (1, -1, "success"),
            (2, 9, "failure"),
        ]
    ]
    tables = {"aggregation_runs": runs, "user_registry": [], "metric_mart": []}
    rows = [make_event(on=offset) for offset in range(4)]
    recomputed_df = ask(publishing.catch_up_stale_days, movie_events=rows, **tables)
    assert sorted(set(collect_sorted_rows(recomputed_df, "metric_date"))) == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]


def test_monthly_rates_sum_only_days_with_both_numerator_and_denominator(ask):
    def make_retention_entry(day_number, returned, cohort_size):
        return {
            "day_number": day_number,
            "returned": returned,
            "cohort_size": cohort_size,
        }

    metrics_by_day = {
        0: {
            "dau": 0,
            "started": 10,
            "finished": 1,
            "retention": [make_retention_entry(1, 1, 2), make_retention_entry(7, 0, 0)],
        },
        1: {
            "dau": 9,
            "started": 30,
            "finished": 9,
            "retention": [make_retention_entry(1.0, 1, 6)],
        },
        2: {
            "dau": "5",
            "finished": 99,
            "retention": [
                make_retention_entry(1, None, 50),
                make_retention_entry("1", 5, 5),
                3,
            ],
        },
        3: {"avg_watch_seconds": 10, "total_finished_views": 1},
        30: {"avg_watch_seconds": 30, "total_finished_views": 3},
        31: {
            "started": 0,
            "finished": 4,
            "avg_watch_seconds": 5,
            "retention": make_retention_entry(1, 1, 1),
        },
    }
    mart_rows = [
        make_mart_row(offset, *metric)
        for offset, metrics in metrics_by_day.items()
        for metric in metrics.items()
    ]
    assert collect_sorted_rows(
        ask(publishing.archive_monthly_report, metric_mart=mart_rows)
    ) == [
        (day(0), 5, 4.5, 9, 0.25, 25, 0.25, None),
        (day(31), 1, None, None, None, None, None, None),
    ]
