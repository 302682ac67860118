"""Pure-Python reference implementations of payload validation and the wire format."""

import io
import json
import re

from viewtide.schemas import (
    DEVICE_TYPES,
    EVENT_TYPES,
    MAX_TIMESTAMP_MS,
    WIRE_EVENTS_SCHEMA,
)

WIRE_HEADER = b"\x00\x00\x00\x00\x01"


def validate_body(body: str | None) -> tuple[str, dict]:
    """Return a JSON body's comma-separated errors and its payload with integer fields parsed."""
    try:
        payload = json.loads(body, parse_constant=_raise_invalid)
    except (TypeError, ValueError):
        return "body", {}
    if not isinstance(payload, dict):
        return "body", {}
    invalid_fields = {
        name
        for name in ("user_id", "movie_id", "session_id")
        if type(payload.get(name)) is not str
    }
    if type(payload.get("event_id", "")) is not str:
        invalid_fields.add("event_id")
    for name, allowed_values in (
        ("event_type", EVENT_TYPES),
        ("device_type", DEVICE_TYPES),
    ):
        if payload.get(name) not in allowed_values:
            invalid_fields.add(name)
    if payload.get("progress_seconds") is None:
        payload.pop("progress_seconds", None)
    bounds = {
        "timestamp": (0, MAX_TIMESTAMP_MS),
        "progress_seconds": (-(2**31), 2**31 - 1),
    }
    for name in bounds.keys() & payload.keys():
        payload[name] = _parse_integer(payload[name])
        if (
            payload[name] is None
            or not bounds[name][0] <= payload[name] <= bounds[name][1]
        ):
            invalid_fields.add(name)
    return ",".join(sorted(invalid_fields)), payload


def encode_varint(number: int) -> bytes:
    remaining = (number << 1) if number >= 0 else ~(number << 1)
    encoded = bytearray()
    while remaining > 0x7F:
        remaining, low_bits = divmod(remaining, 0x80)
        encoded.append(low_bits + 0x80)
    return bytes(encoded + bytes([remaining]))


def text(value: str | bytes) -> bytes:
    content = value.encode() if isinstance(value, str) else value
    return encode_varint(len(content)) + content


def encode_record(event: dict, **raw_fields: bytes) -> bytes:
    """Encode an event as a framed record; ``raw_fields`` overrides the bytes of named fields."""
    progress = event["progress_seconds"]
    fields = {
        name: text(event[name])
        for name in ("event_id", "user_id", "movie_id", "session_id")
    }
    fields |= {
        "event_type": encode_varint(EVENT_TYPES.index(event["event_type"])),
        "timestamp_ms": encode_varint(event["timestamp_ms"]),
        "device_type": encode_varint(DEVICE_TYPES.index(event["device_type"])),
        "progress_seconds": (
            encode_varint(0)
            if progress is None
            else encode_varint(1) + encode_varint(progress)
        ),
    }
    return WIRE_HEADER + b"".join(
        (fields | raw_fields)[name] for name in WIRE_EVENTS_SCHEMA.names
    )


def decode_record(value: bytes | None) -> tuple[str, int | None, dict]:
    """Decode a record into (status, schema ID, event). The event is empty if decoding fails."""
    if value is None or len(value) < 5 or value[0]:
        return "bad_frame", None, {}
    schema_id = int.from_bytes(value[1:5])
    if schema_id != 1:
        return "unknown_schema", schema_id, {}
    try:
        return "ok", 1, _read_event(io.BytesIO(value[5:]))
    except (IndexError, ValueError):
        return "bad_body", 1, {}


def _read_event(stream: io.BytesIO) -> dict:
    def read_varint(low: int, high: int) -> int:
        encoded = [stream.read(1)[0]]
        while encoded[-1] > 0x7F:
            encoded.append(stream.read(1)[0])
        magnitude, sign_bit = divmod(
            sum((byte & 0x7F) << 7 * i for i, byte in enumerate(encoded)), 2
        )
        value = ~magnitude if sign_bit else magnitude
        return (
            value
            if len(encoded) <= 10 and low <= value < high
            else _raise_invalid(value)
        )

    def read_string() -> str:
        length = read_varint(0, 2**31)
        content = stream.read(length)
        return content.decode() if len(content) == length else _raise_invalid(content)

    values = [
        read_string(),
        read_string(),
        read_string(),
        EVENT_TYPES[read_varint(0, 6)],
        read_varint(-(2**63), 2**63),
    ]
    values += [DEVICE_TYPES[read_varint(0, 4)], read_string()]
    values.append(read_varint(-(2**31), 2**31) if read_varint(0, 2) else None)
    return (
        _raise_invalid(values)
        if stream.read()
        else dict(zip(WIRE_EVENTS_SCHEMA.names, values))
    )


def _parse_integer(value) -> int | None:
    is_integral = type(value) in (int, float) and value.is_integer()
    is_integer_string = type(value) is str and re.fullmatch("[+-]?[0-9]+", value)
    return int(value) if is_integral or is_integer_string else None


def _raise_invalid(value):
    raise ValueError(value)
