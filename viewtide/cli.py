"""Command-line interface with one subcommand per schedulable job.

Commands print their reports as JSON lines and exit with status 1 if a report contains a failure.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewtide.operators.series import STEP_S, Period
from viewtide.operators.topic import BLOCK_SIZE
from viewtide.plans import (
    daily,
    dashboards,
    intake,
    loading,
    maintenance,
    monitoring,
    publishing,
)
from viewtide.plans import topic as topic_jobs
from viewtide.schemas import STARTED
from viewtide.session import build_session
from viewtide.sources import json_lines, kafka
from viewtide.sources.inputs import read_input, stream_input
from viewtide.sources.warehouse import Warehouse, get_archive_table
from viewtide.streaming import ingest, telemetry

OPTIONS = {
    "input": {"required": True, "help": "folder of the input tables"},
    "lines": {
        "required": True,
        "help": "folder of text files with one JSON event on each line",
    },
    "target": {"required": True, "help": "root folder of the new warehouse"},
    "servers": {"required": True, "help": "Kafka bootstrap servers"},
    "topic": {"required": True, "help": "name of the event topic"},
    "batch-size": {
        "type": int,
        "default": BLOCK_SIZE,
        "help": "records in a batch, at most",
    },
    "date": {
        "type": date.fromisoformat,
        "help": "the day; by default yesterday in UTC",
    },
    "first": {"type": date.fromisoformat, "help": "first day of the range"},
    "last": {"type": date.fromisoformat, "help": "last day of the range"},
    "clock": {
        "type": datetime.fromisoformat,
        "help": "time to stamp rows with; by default now",
    },
    "until": {
        "type": datetime.fromisoformat,
        "help": "end of the period; by default now",
    },
    "minutes": {"type": float, "default": 60, "help": "length of the period"},
    "archive": {"help": "folder of the archive; by default the warehouse's own"},
    "delivery": {"help": "name of this part of the log; by default a checksum of it"},
    "count": {
        "type": int,
        "default": loading.SYNTHETIC_EVENT_COUNT,
        "help": "number of events",
    },
    "seed": {"type": int, "default": 0, "help": "seed of the draws"},
    "interval": {
        "help": "such as '1 minute', to keep running; by default stop when caught up"
    },
    "refresh": {
        "action": "store_true",
        "help": "keep all daily metrics published as well",
    },
    "broken-limit": {"type": int, "help": "broken messages to tolerate in a block"},
}


class Call(NamedTuple):
    """The warehouse and parsed options for a single CLI invocation."""

    warehouse: Warehouse
    options: argparse.Namespace

    def read(self, table: str) -> DataFrame:
        return read_input(self.warehouse.spark, self.options.input, table)

    def stream(self, table: str) -> DataFrame:
        return stream_input(self.warehouse.spark, self.options.input, table)

    def clock(self) -> datetime:
        return _parse_timestamp(self.options.clock)

    def period(self, duration: timedelta | None = None) -> Period:
        end = _parse_timestamp(self.options.until)
        return Period(end - (duration or timedelta(minutes=self.options.minutes)), end)

    def days(self) -> list[date]:
        end_date = self.options.last or datetime.now(UTC).date() - timedelta(1)
        return daily.date_range(self.options.first or end_date, end_date)

    def target(self) -> Warehouse:
        return Warehouse(self.warehouse.spark, self.options.target)


# A command returns True if it has reported a failure.
Command = Callable[[Call], bool | None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``OPTIONS`` keys."""

    def register(func: Command) -> Command:
        COMMANDS[func] = options
        return func

    return register


@command("date")
def run_day(call: Call) -> bool:
    """Compute and publish one day's metrics."""
    return _print_daily_reports([daily.run_day(call.warehouse, call.options.date)])


@command("first", "last")
def backfill(call: Call) -> bool:
    """Run the daily job for a date range (default: today and the preceding week)."""
    return _print_daily_reports(
        daily.backfill(call.warehouse, call.options.first, call.options.last)
    )


@command()
def catch_up(call: Call) -> bool:
    """Run the daily job for days and cohorts that are stale relative to the fact table."""
    return _print_daily_reports(daily.catch_up(call.warehouse))


@command("first", "last")
def export(call: Call) -> None:
    """Export a date range from the mart to the archive (default: yesterday)."""
    publishing.export_archive(call.warehouse, call.days())


@command("archive", "first", "last")
def monthly_report(call: Call) -> None:
    """Print monthly metrics from the archive for a date range (default: all dates)."""
    options, warehouse = call.options, call.warehouse
    archive = get_archive_table(
        warehouse.spark, options.archive or warehouse.archive.path
    )
    monthly_df = publishing.monthly_report(
        archive, options.first or date.min, options.last or date.max
    )
    for row in monthly_df.orderBy("month_start").collect():
        _print_report(row.asDict())


@command("input")
def publish(call: Call) -> None:
    """Validate intake payloads and write them as keyed Avro records."""
    _print_report(
        intake.publish_payloads(call.warehouse, call.read("intake_payloads"))._asdict()
    )


@command()
def republish(call: Call) -> None:
    """Republish the stored events as keyed Avro records."""
    topic_jobs.republish_events(call.warehouse, call.warehouse.events.read())


@command("input")
def intake_to_metrics(call: Call) -> bool:
    """Run the end-to-end pipeline from intake payloads to the mart and the archive."""
    return _print_daily_reports(
        intake.run_payload_pipeline(call.warehouse, call.read("intake_payloads"))
    )


@command("lines")
def load_lines(call: Call) -> None:
    """Load JSON Lines files into the fact table."""
    lines_df = json_lines.read_lines(call.warehouse.spark, call.options.lines)
    intake.ingest_payloads(call.warehouse, json_lines.lines_to_payloads(lines_df))


@command("input")
def load_topic(call: Call) -> bool:
    """Load topic records into the fact table, rejecting blocks with over ten malformed records."""
    blocks_df = topic_jobs.ingest_blocks_within_limit(
        call.warehouse, call.read("topic_records")
    )
    rejected_count = blocks_df.filter("NOT accepted").count()
    _print_report({"refused_blocks": rejected_count})
    return rejected_count > 0


@command("input", "clock")
def load_history(call: Call) -> None:
    """Load normalised historical events into the fact table."""
    loading.load_history(call.warehouse, call.read("history_events"), call.clock())


@command("count", "clock", "seed")
def load_stand_ins(call: Call) -> None:
    """Load uniformly distributed synthetic events into the fact table."""
    loading.load_synthetic_events(
        call.warehouse, call.clock(), call.options.count, call.options.seed
    )


@command("first", "last")
def compact(call: Call) -> None:
    """Write the latest version of each event in a date range (default: yesterday)."""
    maintenance.compact_events(call.warehouse, call.days())


@command("input", "target")
def purge(call: Call) -> None:
    """Copy the fact table, registry and mart to a new warehouse, excluding the purged keys."""
    tables = (call.warehouse.events, call.warehouse.registry, call.warehouse.mart)
    maintenance.purge(
        call.target(), call.read("purge_requests"), *(t.read() for t in tables)
    )


@command("target", "clock")
def merge_registry(call: Call) -> None:
    """Write a registry with each viewer's earliest first-seen date to the target warehouse."""
    events_df = call.warehouse.unique_events("event_type")
    starts_df = events_df.filter(events_df.event_type == STARTED)
    publishing.merge_registry(
        call.target(), call.warehouse.registry.read(), starts_df, call.clock()
    )


@command("input", "until", "minutes")
def refresh_dashboards(call: Call) -> None:
    """Compute the product, service and infrastructure dashboards and publish them as reports."""
    warehouse = call.warehouse
    dashboard_args = (warehouse, call.read("metric_samples"), call.period())
    reports = {
        "product_panels": dashboards.product_panels(warehouse),
        "service_panels": dashboards.refresh_service_dashboard(*dashboard_args),
        "infrastructure_legends": dashboards.refresh_infrastructure_dashboard(
            *dashboard_args
        ),
    }
    for name, report_df in reports.items():
        warehouse.publish_report(name, report_df)


@command("input", "delivery")
def instrument(call: Call) -> None:
    """Update the counter and histogram samples from one batch of the request log."""
    monitoring.instrument_requests(
        call.warehouse, call.read("request_log"), call.options.delivery
    )


@command("input", "until", "minutes")
def evaluate_alerts(call: Call) -> None:
    """Compute and store alert states and notifications for a period (default: the last hour)."""
    notifications_df = monitoring.evaluate_alerts(
        call.warehouse, call.read("metric_samples"), call.period()
    )
    call.warehouse.publish_report("notifications", notifications_df)


@command("input", "until")
def check_service_levels(call: Call) -> bool:
    """Check latency, errors, lag and liveness at one evaluation tick (default: the current one)."""
    samples_df = call.read("metric_samples")
    period = call.period(timedelta(seconds=STEP_S))
    _, status_df = monitoring.report_service_levels(call.warehouse, samples_df, period)
    status_rows = status_df.toArrow().to_pylist() or [{"passed": False}]
    _print_report(status_rows[0])
    return not status_rows[0]["passed"]


@command("input")
def check_load(call: Call) -> bool:
    """Check every endpoint in the request log against the load thresholds."""
    summary_df = monitoring.report_load(call.warehouse, call.read("request_log"))
    failed_count = summary_df.filter("NOT passed").count()
    _print_report({"failed_endpoints": failed_count})
    return failed_count > 0


@command("input", "interval", "refresh", "broken-limit")
def stream_topic(call: Call) -> None:
    """Stream topic records from files into the fact table."""
    _consume_topic(call, call.stream("topic_records"))


@command("servers", "topic", "batch-size", "interval", "refresh", "broken-limit")
def stream_kafka(call: Call) -> None:
    """Stream the Kafka event topic into the fact table."""
    spark = call.warehouse.spark
    options = call.options
    _consume_topic(
        call,
        kafka.stream_records(spark, options.servers, options.topic, options.batch_size),
    )


@command("lines", "interval", "refresh")
def stream_lines(call: Call) -> None:
    """Stream incoming JSON Lines files into the fact table."""
    lines_df = json_lines.stream_lines(call.warehouse.spark, call.options.lines)
    _run_ingest_job(call, ingest.stream_payload_lines, lines_df)


@command("input", "interval", "refresh")
def stream_payloads(call: Call) -> None:
    """Stream intake payloads into the fact table."""
    _run_ingest_job(call, ingest.stream_payloads, call.stream("intake_payloads"))


@command("input", "interval", "refresh")
def stream_events(call: Call) -> None:
    """Stream normalised events into the fact table."""
    _run_ingest_job(call, ingest.stream_events, call.stream("movie_events"))


@command("input", "interval")
def stream_request_metrics(call: Call) -> None:
    """Update sliding-window request metrics from the request log stream."""
    _run_streaming_job(
        call, telemetry.stream_request_metrics, call.stream("request_log")
    )


@command("input", "interval")
def stream_request_counters(call: Call) -> None:
    """Update cumulative request counters and histograms from the request log stream."""
    _run_streaming_job(
        call, telemetry.stream_request_counters, call.stream("request_log")
    )


@command("input", "interval")
def stream_request_alerts(call: Call) -> None:
    """Fire and resolve the error and latency alerts."""
    _run_streaming_job(
        call, telemetry.stream_request_alerts, call.stream("request_log")
    )


@command("input", "interval")
def stream_gauge_alerts(call: Call) -> None:
    """Fire and resolve the target-down and consumer-lag alerts."""
    _run_streaming_job(
        call, telemetry.stream_gauge_alerts, call.stream("metric_samples")
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Parse ``argv``, run the selected subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(build_session(options.cores), options.warehouse)
    return 1 if options.command(Call(warehouse, options)) else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in COMMANDS.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=func)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--cores", type=int, help="run locally on this many threads"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def _parse_timestamp(value: datetime | None) -> datetime:
    """Resolve a timestamp option, defaulting to now and treating naive values as UTC."""
    ts = value or datetime.now(UTC)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _run_streaming_job(
    call: Call, job: Callable, stream_df: DataFrame, **settings: object
) -> None:
    job(call.warehouse, stream_df, call.options.interval, **settings).awaitTermination()


def _run_ingest_job(
    call: Call, job: Callable, stream_df: DataFrame, **settings: object
) -> None:
    _run_streaming_job(call, job, stream_df, refresh=call.options.refresh, **settings)


def _consume_topic(call: Call, records_df: DataFrame) -> None:
    _run_ingest_job(
        call, ingest.stream_topic, records_df, broken_limit=call.options.broken_limit
    )


def _print_report(report: dict) -> None:
    print(json.dumps(report, default=str))


def _print_daily_reports(reports: Sequence[daily.DayReport]) -> bool:
    for report in reports:
        _print_report(report._asdict())
    return any(report.error for report in reports)
