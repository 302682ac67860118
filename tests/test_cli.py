"""Tests for the command-line interface."""

import json

import pytest

from tests.builders import DEFAULT_BODY, day, deliver, make_event, make_request, sample
from tests.compare import collect_sorted_rows
from viewtide import Warehouse, cli


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Run a CLI command on the test warehouse and return its exit code and printed reports."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)

    def invoke(command: str) -> tuple[int, list[dict]]:
        exit_code = cli.main([*command.split(), "--warehouse", warehouse.root])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return invoke


def test_load_catch_up_compact_and_purge_end_to_end(spark, run, warehouse, tmp_path):
    deliver(
        tmp_path,
        "history_events",
        [make_event("a"), make_event("b"), make_event("b", on=1)],
    )
    deliver(tmp_path, "purge_requests", [{"user_id": "b"}])
    assert run(f"load-history --input {tmp_path} --clock 2026-01-03") == (0, [])

    exit_code, reports = run("catch-up")
    assert exit_code == 0
    assert [report["target_date"] for report in reports] == ["2026-01-02", "2026-01-01"]

    run("compact --last 2026-01-01")
    assert warehouse.compacted_events.partitions() == [day(0)]
    run(f"purge --input {tmp_path} --target {tmp_path}/purged")
    assert Warehouse(spark, f"{tmp_path}/purged").events.read().count() == 1


def test_failed_checks_exit_with_code_one(run, tmp_path):
    deliver(tmp_path, "metric_samples", [sample("up", 0, 1, job="producer")])
    exit_code, [report] = run(
        f"check-service-levels --input {tmp_path} --until 2026-01-01T00:05:14"
    )
    assert (exit_code, report["failed_checks"]) == (0, [])
    exit_code, [report] = run(f"check-service-levels --input {tmp_path}")
    assert (exit_code, report["failed_checks"]) == (1, ["producer_up"])

    deliver(tmp_path, "request_log", [make_request(0), make_request(60)])
    assert run(f"check-load --input {tmp_path}") == (1, [{"failed_endpoints": 1}])


def test_streamed_lines_refresh_mart_and_can_be_exported(run, warehouse, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.jsonl").write_text(
        json.dumps(DEFAULT_BODY | {"timestamp": 1_767_225_600_000})
    )
    assert run(f"stream-lines --lines {tmp_path}/lines --refresh") == (0, [])
    assert run("export --last 2026-01-01") == (0, [])
    assert ("dau", "1") in collect_sorted_rows(
        warehouse.archive.read(), "metric_name", "value"
    )
    exit_code, [report] = run(f"monthly-report --archive {warehouse.archive.path}")
    assert (exit_code, report["month_start"], report["peak_dau"]) == (
        0,
        "2026-01-01",
        1,
    )
    assert run("monthly-report --first 2026-01-02") == (0, [])


def test_missing_option_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["purge", "--warehouse", "anywhere"])
    assert "--target" in capsys.readouterr().err
