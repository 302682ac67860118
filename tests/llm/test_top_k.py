"""Test the pruned top-k search against a brute-force reference that scores every pair."""

import math
import random

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import stored_rows, table
from viewtide.llm import queries, top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(rows, query_stride, k):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    results = []
    for query_id, query in dict(
        sorted(row for row in vectors if row[0] % query_stride == 0)
    ).items():
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def search(spark, rows, query_stride, k, **search_kwargs):
    vectors_df = top_k.quantize(table(spark, rows, EMBEDDINGS_SCHEMA))
    return top_k.search(
        vectors_df,
        vectors_df.filter(f"vec_id % {query_stride} = 0"),
        k,
        **search_kwargs,
    )


@pytest.mark.parametrize("size", [0.005, 1, 1000, 3_000_000])
def test_results_are_exact_with_ties_and_at_any_magnitude(spark, size):
    rng = random.Random(size)
    # Vectors with adjacent IDs have similar directions, so many blocks are pruned.
    rows = [
        (
            vec_id,
            [
                size * (math.sin(vec_id / 40 + axis) + rng.uniform(-0.2, 0.2))
                for axis in range(4)
            ],
        )
        for vec_id in range(-20, 600)
    ]
    actual_df = search(spark, rows, 10, 5, segment_size=250, group_size=25)
    assert_rows_equal(actual_df, reference_top_k(rows, 10, 5))


def test_edge_case_rows_match_reference(spark):
    rows = [
        (0, [1.0, -1.0]),
        (0, [1.0, 2.0]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [-0.001, 1.0, 9.0]),
        (4, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [5.0, 5.0]),
    ]
    assert_rows_equal(search(spark, rows, 2, 9), reference_top_k(rows, 2, 9))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert collect_sorted_rows(search(spark, rows, 2, 5)) == []


def test_sample_embeddings_match_reference(spark, sample_dir):
    rows = stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_rows_equal(
        queries.nearest_vectors(spark, sample_dir), reference_top_k(rows, 50, 5)
    )
