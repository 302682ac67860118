"""Generators for small input tables that cover the edge cases their data contracts allow.

All data is synthetic, including the deliberately corrupted JSON and bytes.
Values are drawn from small pools, so ties, duplicates and key collisions are common.
"""

import json
import random
from pathlib import Path

from tests import plain
from tests.builders import (
    at,
    day,
    deliver,
    make_event,
    serialize_labels,
    make_mart_row,
    make_request,
    sample,
)
from viewtide import metric_names as names
from viewtide.functions.histograms import (
    INFINITY,
    REQUEST_DURATION_BUCKETS,
    format_le_label,
)
from viewtide.schemas import (
    DEVICE_TYPES,
    EVENT_TYPES,
    HISTORY_EVENTS_SCHEMA,
    MAX_TIMESTAMP_MS,
)

# The last two strings sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_STRINGS = ["", "a", "A", "a ", "é", 'q"\\,=', "\uffee", "\U0001f3ac"]
USERS = ["guest"] * 12 + EDGE_CASE_STRINGS + [f"u{n}" for n in range(40)]
MOVIES = EDGE_CASE_STRINGS + [f"m{n}" for n in range(8)]
DAYS = [-40, 0, 1, 2, 3, 5, 6, 9, 12, 16, 17, 18, 19, 20, 23]
ORIGIN_MS = int(at().timestamp()) * 1000


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write each input table as two Parquet files, with rows in random order."""
    for name, rows in generate_edge_case_tables(seed).items():
        deliver(data_dir, name, rows[::2])
        deliver(data_dir, name, rows[1::2])


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = _generate_events(rng)
    allow_duplicates = {
        "movie_events": events,
        "history_events": _generate_history(rng, events),
        "topic_records": _generate_records(rng, events),
        "user_registry": _generate_registry(rng),
        "request_log": _generate_requests(rng),
        "metric_samples": _generate_samples(rng),
        "alert_feed": _generate_alerts(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 8)
        for name, rows in allow_duplicates.items()
    }
    tables |= {
        "intake_payloads": _generate_payloads(rng),
        "purge_requests": _generate_purge_requests(rng),
        "metric_mart": _generate_mart_rows(rng),
        "aggregation_runs": _generate_runs(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_events(rng: random.Random) -> list[dict]:
    value_pools = {
        "movie_id": MOVIES,
        "event_type": [*EVENT_TYPES, *EVENT_TYPES[:4], EVENT_TYPES[0], "view_started"],
        "device_type": [*DEVICE_TYPES, "tv", ""],
        "session_id": ["", "s1", "s2"],
        "progress_seconds": [None, None, 0, 1, 2, 7, -5, 2**31 - 1, -(2**31)],
    }
    rows = []
    for _ in range(900):
        day_offset = rng.choice(DAYS)
        row = make_event(
            rng.choice(USERS),
            on=day_offset,
            second=rng.choice([-1, 0, 0.25, 60, 3599, 3600, 7300.5, 86_399]),
            event_id=f"e{rng.randrange(300)}",
            inserted_at=at(
                rng.choice([0, 0.5, 7200]),
                min(day_offset + rng.choice([0, 0, 1, 7]), 20),
            ),
            **{column: rng.choice(pool) for column, pool in value_pools.items()},
        )
        rows.append(row)
        while rng.random() < 0.35:
            column = rng.choice(list(value_pools))
            inserted_at = rng.choice(
                [row["inserted_at"], at(7200, 13), at(days=min(day_offset, 20))]
            )
            rows.append(
                row
                | {column: rng.choice(value_pools[column]), "inserted_at": inserted_at}
            )
    return rows


def _generate_history(rng: random.Random, events: list[dict]) -> list[dict]:
    overrides = [{column: None} for column in HISTORY_EVENTS_SCHEMA.names]
    overrides += [{}, {"progress_seconds": 99}, {"event_date": day(-3)}] * 4
    return [row | rng.choice(overrides) for row in rng.sample(events, 150)]


def _generate_records(rng: random.Random, events: list[dict]) -> list[dict]:
    raw_fields = [
        {"event_id": plain.text(b"\xff")},
        {"user_id": plain.text(b"\xed\xa0\x80")},
        {"session_id": plain.text(b"\xc0\x80")},
        {"movie_id": plain.text("x" * 9000)},
        {"movie_id": plain.encode_varint(-1)},
        {"movie_id": plain.encode_varint(2**62)},
        {"event_type": plain.encode_varint(6)},
        {"event_type": b"\x80\x00"},
        {"device_type": plain.encode_varint(-1)},
        {"device_type": plain.encode_varint(2**32)},
        {"timestamp_ms": b"\x80" * 10 + b"\x00"},
        *(
            {"timestamp_ms": plain.encode_varint(ms)}
            for ms in (-1, 0, 2**63 - 1, -(2**63), 2**63)
        ),
        *(
            {"timestamp_ms": plain.encode_varint(MAX_TIMESTAMP_MS + delta)}
            for delta in (0, 1)
        ),
        *(
            {"progress_seconds": b"\x02" + plain.encode_varint(n)}
            for n in (2**31, -(2**31) - 1)
        ),
        *(
            {"progress_seconds": raw}
            for raw in (b"", b"\x02", b"\x04", b"\x00\x00", b"\x02\x80")
        ),
    ]
    valid_events = [
        row
        | {
            "timestamp_ms": int(row["event_ts"].timestamp() * 1000)
            + rng.choice([0, 700])
        }
        for row in events
        if row["event_type"] in EVENT_TYPES and row["device_type"] in DEVICE_TYPES
    ]
    overrides = [
        {},
        {},
        {"event_id": "unknown"},
        {"progress_seconds": None},
        {"movie_id": "other"},
    ]
    values = [
        plain.encode_record(rng.choice(valid_events[:80]) | rng.choice(overrides))
        for _ in range(250)
    ]
    values += [
        plain.encode_record(rng.choice(valid_events), **raw) for raw in raw_fields
    ]
    values += [values[0][:length] for length in range(len(values[0]))]
    values += [
        None,
        b"\x01" + values[0][1:],
        b"\x00\xff\xff\xff\xff",
        b"\0\0\0\0\2" + values[0][5:],
    ]
    return [
        {
            "partition_no": rng.choice([0, 0, 0, 1]),
            "record_offset": rng.choice([0, 0, 0, 65_400, 2**40]) + index,
            "record_ts": at(rng.choice([0, 0.5, 1]), 21),
            "record_key": rng.choice([None, b"ignored"]),
            "record_value": value,
        }
        for index, value in enumerate(values)
    ]


def _generate_payloads(rng: random.Random) -> list[dict]:
    def make_payload() -> dict:
        optional_fields = {
            "event_id": rng.choice(EDGE_CASE_STRINGS[:3]),
            "timestamp": ORIGIN_MS + rng.choice([-1, 0, 1999, 86_400_000]),
            "progress_seconds": rng.choice([None, 0, 7, -3]),
        }
        return {
            "user_id": rng.choice(USERS[:20]),
            "movie_id": rng.choice(MOVIES),
            "event_type": rng.choice(EVENT_TYPES[:3]),
            "device_type": rng.choice(DEVICE_TYPES),
            "session_id": rng.choice(EDGE_CASE_STRINGS),
        } | {
            name: value for name, value in optional_fields.items() if rng.random() < 0.8
        }

    json_literals = (
        """null true 5 0 -0.0 -1 12.0 1.5 1e3 1e-3 1e30 1e400 2147483647 2147483648
        -2147483648 4294967295999 4294967296000 123456789012345678901234567890123456789012
        "" "12" "-12" "+7"
        "000000000000000000000000012" "12.0" "1e3" "12\\n" "\\u002012" "\\u0661" "tv" "TV" "LIKED"
        "null" "true" [] ["TV"] {} {"a":1} {"a":1,"a":2} [{"a":1,"a":2}]""".split()
    )
    fields = [
        *make_payload()
        | dict.fromkeys(["event_id", "timestamp", "progress_seconds", "USER_ID"])
    ]
    bodies = [json.dumps(make_payload(), ensure_ascii=n % 2 == 0) for n in range(150)]
    for name in fields:
        bodies.append(
            json.dumps(
                {key: value for key, value in make_payload().items() if key != name}
            )
        )
        bodies += [
            f'{json.dumps(make_payload())[:-1]}, "{name}": {literal}}}'
            for literal in json_literals
        ]
        bodies += [
            f'{{"{name}": {literal}, {json.dumps(make_payload())[1:]}'
            for literal in json_literals[::6]
        ]
    valid_body = bodies[0]
    bodies += [
        None,
        "",
        " ",
        "null",
        "5",
        '"x"',
        "{}",
        f"[{valid_body}]",
        f" \n{valid_body}\t\r\n",
        valid_body[:-1],
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            "x",
            ",",
            "]",
            "}",
            valid_body,
            f",{valid_body}",
            f",{valid_body}]",
            "//",
        )
    ]
    bodies += [
        valid_body.replace('"', "'"),
        "\ufeff" + valid_body,
        json.dumps(make_payload(), indent=2),
    ]
    extra_fields = [
        "",
        '"x":NaN',
        '"x":01',
        '"x":"\t"',
        '"x":[1,]',
        '"end_mark":{}',
        '"timestamp":[1,]',
    ]
    bodies += [f"{valid_body[:-1]},{extra}}}" for extra in extra_fields]
    return [
        {
            "payload_id": 7 * index - 50,
            "received_at": at(rng.choice([0, 0.0015, 61, 9e4])),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def _generate_registry(rng: random.Random) -> list[dict]:
    return [
        {
            "user_id": rng.choice([*USERS[:35], "gone"]),
            "first_date": day(rng.choice([-90, *DAYS])),
            "computed_at": at(rng.choice([0, 1])),
        }
        for _ in range(70)
    ]


def _generate_purge_requests(rng: random.Random) -> list[dict]:
    keys = [{"event_id": f"e{rng.randrange(330)}"} for _ in range(40)]
    keys += [{"user_id": user} for user in ("", "a", "a", "gone", "nobody")]
    keys += [
        {},
        {"event_date": day(2)},
        {"event_date": day(99)},
        {"event_date": day(5), "user_id": "u1"},
    ]
    return [
        {"request_id": index, "requested_at": at()} | key
        for index, key in enumerate(keys)
    ]


def _generate_mart_rows(rng: random.Random) -> list[dict]:
    values = [
        0,
        31,
        12.0,
        0.0001,
        -1.5,
        1e30,
        None,
        True,
        "7",
        'é "quoted"\n',
        [],
        [1],
        [{}],
        {"a": 1},
    ]
    values += [
        [{"a": 1, "": "x"}, {"b": None, "c": [2]}],
        [{"a": 1}, {}],
        [{"a": 1}, None],
    ]
    metrics = [
        "dau",
        "started",
        "conversion_rate",
        "avg_watch_seconds",
        "retention_d1",
        "top_movies",
    ]
    rows = [
        make_mart_row(day_offset, name, rng.choice(values))
        | {"computed_at": at(rng.choice([0, 0.00025, 7200]), 20)}
        for day_offset in range(-3, 21)
        for name in rng.sample([*metrics, "DAU", "note"], 6)
    ]
    return rows + [make_mart_row(0, "bare", 0) | {"metric_value": '{"other": 1}'}]


def _generate_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": index,
            "target_date": day(rng.choice(DAYS[2:])),
            "started_at": at(rng.choice([0, 3590, 7200]), rng.choice([13, 19, 20])),
            "duration_s": rng.choice([0.0, 1.0, 10.0, 10.5, 300.0, 4000.25]),
            "status": rng.choice(["success", "failure", "failure"]),
        }
        for index in range(50)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = []
    for start in (-400, -100, 200, 3300, 3600, 3900, 10_700):
        fault_rate = rng.choice([0.02, 0.06, 0.3])
        for _ in range(120):
            row = make_request(
                start
                + rng.randrange(20) * 15
                + rng.choice([0, 0, 0.000001, 7, 14.999999]),
                job=rng.choice(["producer", "producer", "aggregation"]),
                instance=rng.choice(["", "i1"]),
                endpoint=rng.choice(["/events"] * 5 + ["/health", "/health/", '/é"\\']),
                duration_s=rng.choice([0.0, 0.005, 0.25, 1.0, rng.random()]),
            )
            if rng.random() < fault_rate:
                row["status"] = rng.choice([None, 399, 400, 499, 500, 700])
                row["exception"] = rng.choice([None, None, "", "ValueError"])
            if rng.random() < fault_rate:
                row["duration_s"] = rng.choice([1.000001, 5.0, 80.0])
            rows.append(row)
    return rows + [make_request(11_130, endpoint="/metrics")]


def _generate_samples(rng: random.Random) -> list[dict]:
    def generate_scrape_times() -> list[float]:
        seconds = [rng.choice([-900, -300.5, 0])]
        while seconds[-1] < 4100:
            intervals = [15] * 30 + [0.25, 14.75, 16.5, 30, 60, 300, 315, 900]
            seconds.append(seconds[-1] + rng.choice(intervals))
        return seconds

    def maybe_inject_non_finite(value: float) -> float:
        return rng.choice([value] * 60 + [float("nan"), INFINITY, -INFINITY])

    def add_gauge(metric: str, values: list[float], **labels: str) -> None:
        value = values[0]
        for second in generate_scrape_times():
            value = rng.choice(values) if rng.random() < 0.12 else value
            rows.append(
                sample(metric, second, maybe_inject_non_finite(value), **labels)
            )

    def add_counter(metric: str, increment: float, **labels: str) -> None:
        total = rng.choice([0, 1e6])
        for second in generate_scrape_times():
            total = rng.choice([total] * 40 + [0, -2]) + increment * rng.choice(
                [0, 1, 1, 3]
            )
            rows.append(
                sample(metric, second, maybe_inject_non_finite(total), **labels)
            )

    rows: list[dict] = []
    for job_labels in ({"job": "producer"}, {"job": "aggregation"}, {}):
        for instance in ("i0", 'é"=,'):
            target_labels = job_labels | {"instance": instance, "instance-zone": "z"}
            add_gauge(names.UP, [0, 1], **target_labels)
            add_counter(names.REQUESTS, 100, endpoint="/events", **target_labels)
            add_counter(
                names.ERRORS,
                5,
                error_type=rng.choice(["", "client_error"]),
                **target_labels,
            )
            add_counter(names.PUBLISHED, 3, event_type="LIKED", **target_labels)
        add_counter(names.REQUEST_DURATION.sum, 0.37, **job_labels)
        add_counter(names.REQUEST_DURATION.count, rng.choice([0, 1]), **job_labels)
        for increment, bound in zip(
            [50, 85, 96, 100], [*REQUEST_DURATION_BUCKETS[5::2], INFINITY]
        ):
            add_counter(
                names.REQUEST_DURATION.bucket,
                increment,
                le=format_le_label(bound),
                **job_labels,
            )
    for group_labels in (
        {"consumergroup": names.INGEST_CONSUMER_GROUP, "topic": "t"},
        {"topic": "t"},
    ):
        for partition in "01":
            add_gauge(
                names.CONSUMER_LAG,
                [9500, -1, 500, 501],
                partition=partition,
                **group_labels,
            )
            add_gauge(
                names.TOPIC_PARTITIONS, [0, 25, 50], partition=partition, **group_labels
            )
    add_gauge(names.BROKERS, [0, 1, 2, 3])
    add_gauge(names.MART_CONNECTIONS, [0, 4], state="idle")
    add_counter(names.CLICKHOUSE_ROWS_INSERTED, 10)
    for database in (names.MART_DATABASE, "other"):
        add_counter(names.MART_ROWS_FETCHED, 10, job=names.MART_JOB, datname=database)
    return rows


def _generate_alerts(rng: random.Random) -> list[dict]:
    label_sets = [
        {},
        {"job": ""},
        {"job": "p"},
        {"job": "p", "instance": "é"},
        {"job": "p", "instance": "Z"},
    ]
    return [
        {
            "alertname": name,
            "severity": severity,
            "labels": serialize_labels(site=site, **labels),
            "ts": at(15 * step),
            "value": rng.random(),
            "active_since": at(rng.choice([-15, 15 * (step - step % 4)])),
            "state": rng.choice(["pending", "firing"]),
        }
        for name in ("Down", "Slow")
        for severity, probability in (("warning", 0.7), ("critical", 0.1))
        for site in "ab"
        for labels in label_sets
        for step in range(12)
        if rng.random() < probability
    ]
