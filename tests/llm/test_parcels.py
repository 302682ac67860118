"""Tests for record packing, bucket routing and staging tables."""

import os
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from viewtide.llm import arrays, parcels
from viewtide.llm.staging import staged

LONGS = st.integers(-(2**63), 2**63 - 1)


def rows_to_columns(rows, num_columns):
    return list(np.array(rows, np.int64).reshape(-1, num_columns).T)


@settings(database=None)
@given(st.lists(st.tuples(LONGS, st.integers(0, 300), st.just(7))))
def test_pack_unpack_round_trip(rows):
    assert list(zip(*parcels.unpack(parcels.pack(rows_to_columns(rows, 3))))) == rows


@settings(database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40, 2**62])] * 3)))
def test_argsort_rows_handles_any_bit_width(rows):
    assert [rows[i] for i in arrays.argsort_rows(rows_to_columns(rows, 3))] == sorted(
        rows
    )


@pytest.mark.parametrize(("fan_out", "first_parcels"), [(100, 50), (8, 7), (4, 4)])
def test_routes_records_to_buckets_for_any_fan_out(spark, fan_out, first_parcels):
    router = parcels.BucketRouter(50, fan_out)
    values = np.arange(5000)
    packed_batch = router.send(values % 50, [values])
    assert packed_batch.num_rows == first_parcels
    routed_df = router.deliver(
        spark.createDataFrame(packed_batch.to_pylist(), parcels.PACKED_BLOCK_SCHEMA)
    )
    bucket_values = [
        (bucket, sorted(arrays.concat_tables(list(chunks))[0]))
        for bucket, chunks in parcels.iter_buckets(routed_df.toArrow().to_batches())
    ]
    assert sorted(bucket_values) == [
        (bucket, list(range(bucket, 5000, 50))) for bucket in range(50)
    ]


@pytest.mark.parametrize("fan_out", [100, 8, 4])
def test_routing_is_deterministic_regardless_of_input_order(spark, fan_out):
    router = parcels.BucketRouter(50, fan_out)
    packed_batches = [
        router.send(values % 50, [values]) for values in np.arange(5000).reshape(10, -1)
    ]

    def route_and_collect(batches):
        blocks_df = spark.createDataFrame(
            list(parcels.iter_rows(batches)), parcels.PACKED_BLOCK_SCHEMA
        )
        return sorted(
            router.deliver(blocks_df).collect(), key=lambda block: block.bucket
        )

    assert route_and_collect(packed_batches) == route_and_collect(packed_batches[::-1])


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(5)) as staged_df:
        table_dir = os.path.dirname(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 5
    assert not os.path.exists(table_dir) and os.path.exists(os.path.dirname(table_dir))
