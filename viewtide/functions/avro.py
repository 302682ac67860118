"""Vectorised binary encoding and decoding of flat Avro records over Arrow batches.

Spark's built-in Avro functions require an extra package and accept trailing bytes after a record.
A schema here maps each field name to its type: ``string``, ``number`` (long, int or enum index)
or ``optional`` (a union of null and a number).
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bit offset of each of the up to ten bytes in a 64-bit varint. The tenth byte holds only one bit.
VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode(schema: Mapping[str, str], fields: Mapping[str, Column]) -> Column:
    """Encode ``fields`` as a binary Avro record, using minimal-length varints."""
    field_types = list(schema.values())

    @arrow_udf("binary")
    def encode_avro(*columns: pa.Array) -> pa.Array:
        parts = []
        for field_type, column in zip(field_types, columns):
            if field_type == "string":
                parts += [
                    _encode_varints(pc.binary_length(column)),
                    column.cast(pa.large_binary()),
                ]
            elif field_type == "optional":
                parts += [_encode_varints(column.is_valid()), _encode_varints(column)]
            else:
                parts.append(_encode_varints(column))
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))

    return encode_avro(*(fields[name] for name in schema))


def decode(schema: Mapping[str, str], body: Column) -> Column:
    """Decode a binary Avro record into a struct, or null unless ``body`` is exactly one record.

    Strings are returned as bytes and numbers as longs; further validation is up to the caller.
    """
    field_types = dict(schema)
    ddl_fields = (
        f"{name} {'binary' if field_type == 'string' else 'long'}"
        for name, field_type in field_types.items()
    )

    @arrow_udf(", ".join(ddl_fields))
    def decode_avro(bodies: pa.Array) -> pa.Array:
        reader = _BatchReader(bodies)
        decoders = {
            "string": reader.string,
            "number": reader.number,
            "optional": reader.optional,
        }
        fields = [decoders[field_type]() for field_type in field_types.values()]
        is_valid = reader.sound & (reader.at == reader.end)
        return pa.StructArray.from_arrays(
            fields, list(field_types), mask=pa.array(~is_valid)
        )

    return decode_avro(body)


class _BatchReader:
    """Vectorised reader that keeps one cursor per record and advances them in lockstep."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bodies.offset :][: len(bodies) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.sound = np.array(bodies.is_valid())

    def number(self, is_present: np.ndarray | bool = True) -> np.ndarray:
        zigzag = np.zeros(len(self.at), np.uint64)
        active_rows = np.flatnonzero(self.sound & is_present)
        for shift in VARINT_SHIFTS:
            self.sound[active_rows] = self.at[active_rows] < self.end[active_rows]
            active_rows = active_rows[self.sound[active_rows]]
            byte = self.data[self.at[active_rows]].astype(np.uint64)
            self.at[active_rows] += 1
            zigzag[active_rows] |= (byte & 0x7F) << shift
            active_rows = active_rows[
                byte > (1 if shift == VARINT_SHIFTS[-1] else 0x7F)
            ]
        self.sound[active_rows] = False
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def string(self) -> pa.Array:
        lengths = self.number()
        self.sound &= (lengths >= 0) & (lengths <= self.end - self.at)
        lengths[~self.sound] = 0
        offset_deltas = self.at - (np.cumsum(lengths) - lengths)
        content = self.data[
            np.arange(lengths.sum()) + np.repeat(offset_deltas, lengths)
        ]
        self.at += lengths
        return _build_binary_array(content, lengths)

    def optional(self) -> pa.Array:
        branch = self.number()
        self.sound &= (branch == 0) | (branch == 1)
        return pa.array(self.number(branch == 1), mask=branch != 1)


def _encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode each number as a zigzag varint. Nulls are encoded as empty byte strings."""
    signed = numbers.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bytes = max(1, np.count_nonzero(zigzag.max(initial=0) >> VARINT_SHIFTS))
    shifted = zigzag[:, None] >> VARINT_SHIFTS[:max_bytes]
    octets = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).astype(np.uint8) << 7
    byte_mask = shifted > 0
    byte_mask[:, 0] = np.array(numbers.is_valid())
    return _build_binary_array(octets[byte_mask], byte_mask.sum(axis=1))


def _build_binary_array(content: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
