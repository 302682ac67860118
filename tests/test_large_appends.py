"""Large appends update the fact table and its summaries without unnecessary shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import amended, day, make_event, make_df
from tests.compare import collect_sorted_rows
from viewtide.plans import condensing
from viewtide.schemas import LIKED
from viewtide.sources import tables


@pytest.mark.parametrize(
    ("count", "task_rows", "shuffled"),
    [(40_000, 20_000, False), (400, 20_000, True), (40_000, 19_999, True)],
    ids=["full files", "small files", "large tasks"],
)
def test_append_shuffles_only_for_small_files_or_large_tasks(
    spark, warehouse, monkeypatch, count, task_rows, shuffled
):
    monkeypatch.setattr(tables, "UNSHUFFLED_TASK_ROWS", task_rows, raising=False)
    events_df = spark.range(0, count, 1, 2).selectExpr(
        "string(id) AS event_id",
        "string(id % 97) AS user_id",
        f"date_add(DATE '{day(0)}', int(id % 2)) AS event_date",
    )
    assert warehouse.events.append(events_df) == [day(0), day(1)]
    assert warehouse.events.read().filter("load_id IS NOT NULL").count() == count
    files = list(Path(warehouse.events.path).rglob("*.parquet"))
    assert len(files) == (2 if shuffled else 4)
    for file in files:
        user_ids = pq.read_table(file)["user_id"].to_pylist()
        assert user_ids == sorted(user_ids)
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_partition_is_rebuilt_without_join_when_most_users_change(
    spark, warehouse, monkeypatch
):
    initial_events = [
        make_event(f"u{n}", on=day_offset) for day_offset in (0, 1) for n in range(4)
    ]
    warehouse.events.append(make_df(spark, "movie_events", initial_events))
    condensing.refresh_summaries(warehouse)
    joined_dates = set()
    original_lookup_join = condensing.lookup_join

    def spy_lookup_join(df, *args):
        joined_dates.update(collect_sorted_rows(df, "event_date"))
        return original_lookup_join(df, *args)

    monkeypatch.setattr(condensing, "lookup_join", spy_lookup_join)
    likes = [amended(row, event_type=LIKED) for row in initial_events[1:5]]
    warehouse.events.append(make_df(spark, "movie_events", likes))
    condensing.refresh_summaries(warehouse)
    assert joined_dates == {(day(1),)}
    starts = collect_sorted_rows(
        warehouse.viewer_days.read(), "event_date", "user_id", "started"
    )
    assert [started for *_, started in starts] == [1, 0, 0, 0, 0, 1, 1, 1]
    titles = collect_sorted_rows(warehouse.viewer_titles.read())
    assert [title for *_, title in titles] == [
        "m",
        None,
        None,
        None,
        None,
        "m",
        "m",
        "m",
    ]
