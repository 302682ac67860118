"""Test that queries whose logic depends on a value from their input handle empty tables."""

import pytest

from tests.builders import deliver
from viewtide.queries import facts, ingestion, learning, publishing, streams, telemetry
from viewtide.schemas import INPUT_SCHEMAS


@pytest.mark.parametrize(
    "query",
    [
        facts.purge_by_key,
        ingestion.intake_to_daily_metrics,
        learning.movie_flow_rank,
        learning.recommend_movies,
        learning.viewer_tiers,
        publishing.archive_monthly_report,
        publishing.catch_up_stale_days,
        publishing.refresh_product_dashboard,
        streams.stream_cohort_retention,
        streams.stream_gauge_alerts,
        telemetry.sli_report,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for table_name in INPUT_SCHEMAS:
        deliver(tmp_path, table_name, [])
    assert query(spark, str(tmp_path)).isEmpty()
