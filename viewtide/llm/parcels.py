"""Shuffle small per-token records without the overhead of one Spark row per token.

Each task packs its records for a bucket into a single row, a packed block ``(bucket, payload)``.
Spark shuffles and sorts these blocks, so a record costs a few bytes instead of about twenty.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from viewtide.llm.arrays import Table, changes, concat_tables, take

PACKED_BLOCK_SCHEMA = "bucket long, payload binary"
FAN_OUT = 1024
RECORDS_PER_CHUNK = 1 << 19


class BucketRouter(NamedTuple):
    """Routes records from tasks to ``buckets`` buckets.

    With more buckets than ``fan_out``, blocks would hold only a few records each. In that case they
    are keyed by bucket range, and additional shuffle stages narrow the ranges.
    """

    buckets: int
    fan_out: int = FAN_OUT

    def send(self, bucket_ids: np.ndarray, records: Table) -> pa.RecordBatch:
        """Pack records into blocks keyed by their destination bucket or bucket range."""
        return _pack_by_bucket_range(bucket_ids, records, self._widths()[0])

    def relay(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and repack blocks from ``send`` until each belongs to a single bucket."""
        for width, next_width in pairwise(self._widths()):
            salt = pmod(xxhash64("payload"), lit(width))
            shuffled = _sort_deterministically(blocks.repartition("bucket", salt))
            blocks = shuffled.mapInArrow(
                lambda batches, target_width=next_width: _repack_by_bucket_range(
                    batches, target_width
                ),
                PACKED_BLOCK_SCHEMA,
            )
        return blocks

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Partition and sort blocks by bucket, as required by ``iter_buckets``."""
        return _sort_deterministically(self.relay(blocks).repartition("bucket"))

    def _widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def pack(table: Table) -> bytes:
    """Compress a table, splitting each column into byte planes to keep similar bytes together."""
    mins = [int(column.min()) if len(column) else 0 for column in table]
    deltas = [
        np.subtract(column, min_value, dtype="<i8")
        for column, min_value in zip(table, mins)
    ]
    widths = [
        (int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8
        for column in deltas
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [
        compressor.compress(
            np.array([len(table), len(table[0]), *mins, *widths], "<i8").tobytes()
        )
    ]
    for column, width in zip(deltas, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a table serialized by ``pack``."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    num_columns, num_rows = np.frombuffer(data, "<i8", 2).tolist()
    mins, widths = np.frombuffer(data, "<i8", 2 * num_columns, 16).reshape(
        2, num_columns
    )
    planes = iter(
        np.frombuffer(data, np.uint8)[16 * (num_columns + 1) :].reshape(
            widths.sum(), num_rows
        )
    )
    table = []
    for min_value, width in zip(mins, widths):
        column = np.zeros((num_rows, 8), np.uint8)
        for byte_idx in range(width):
            column[:, byte_idx] = next(planes)
        table.append(column.view("<i8").ravel() + min_value)
    return table


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts one at a time. Intended for tables with a few large rows."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def iter_record_chunks(
    blocks: Iterable[dict], chunk_size: int = RECORDS_PER_CHUNK
) -> Iterator[list[np.ndarray]]:
    """Unpack blocks and yield their records as tables of about ``chunk_size`` records."""
    tables, num_records = [], 0
    for block in blocks:
        tables.append(unpack(block["payload"]))
        num_records += len(tables[-1][0])
        if num_records >= chunk_size:
            chunk = concat_tables(tables)
            tables = []
            num_records = 0
            yield chunk
    if tables:
        yield concat_tables(tables)


def iter_buckets(
    batches: Iterable[pa.RecordBatch], chunk_size: int = RECORDS_PER_CHUNK
) -> Iterator[tuple[int, Iterator[list[np.ndarray]]]]:
    """Yield each bucket in a partition, along with an iterator over its record chunks."""
    for bucket, blocks in groupby(iter_rows(batches), itemgetter("bucket")):
        yield bucket, iter_record_chunks(blocks, chunk_size)


def _sort_deterministically(blocks: DataFrame) -> DataFrame:
    """Sort each partition by bucket and payload hash, making the result independent of arrival order.

    Repacked blocks are partitioned by their content. A task that is retried after executor loss
    must therefore produce identical blocks, or some records would be duplicated and others lost.
    """
    hashed = blocks.withColumn("digest", xxhash64("payload"))
    return hashed.sortWithinPartitions("bucket", "digest").drop("digest")


def _pack_by_bucket_range(
    bucket_ids: np.ndarray, records: Table, width: int
) -> pa.RecordBatch:
    """Pack one block per range of ``width`` buckets, adding a bucket id column if ``width`` > 1."""
    range_ids = bucket_ids // width
    sort_idx = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    range_ids, *table = take(
        [range_ids, *records, bucket_ids] if width > 1 else [range_ids, *records],
        sort_idx,
    )
    starts = np.flatnonzero(changes([range_ids]))
    payloads = [
        pack(take(table, slice(*bounds)))
        for bounds in pairwise([*starts, len(range_ids)])
    ]
    return pa.record_batch(
        {"bucket": range_ids[starts], "payload": pa.array(payloads, pa.binary())}
    )


def _repack_by_bucket_range(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for _, chunks in iter_buckets(batches):
        for *records, bucket_ids in chunks:
            yield _pack_by_bucket_range(bucket_ids, records, width)
