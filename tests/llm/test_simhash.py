"""Test SimHash near-duplicate grouping against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    stored_rows,
    table,
    with_edge_case_rows,
)
from viewtide.llm import gray_index, queries, simhash


def reference_fingerprint(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    docs_with_id = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other in docs_with_id
                    if other in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_near_duplicate_texts():
    return [
        generate_text(seed % 5, 400) + f" end{seed}" * (seed % 4) for seed in range(40)
    ]


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 4096), (4, 16), (0, 16), (7, 50)]
)
def test_index_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    for chain in range(60):
        # Half of the chains differ only in the low 20 bits, so they span many pages.
        num_bits = 20 if chain % 2 else 64
        value = rng.getrandbits(num_bits)
        for _ in range(12):
            fingerprints.add(
                value := value
                ^ sum(
                    1 << bit for bit in rng.sample(range(num_bits), rng.randint(2, 6))
                )
            )
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = table(spark, zip(fingerprints), "value long").select(
        col("value").alias("fingerprint")
    )
    edges = collect_sorted_rows(
        gray_index.find_similarity_edges(fingerprints_df, distance, page_size)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("size", [10, 10**8, 10**11])
def test_any_four_bit_flips_leave_a_block_mask_unaffected(size):
    rng = random.Random(size)
    masks = gray_index.choose_block_masks(4, size)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_adjacent_gray_ranks_differ_by_one_bit(spark):
    codes = [
        row.id
        for row in spark.range(64).orderBy(gray_index.gray_rank(col("id"))).collect()
    ]
    assert codes == [rank ^ rank >> 1 for rank in range(64)]


def test_groups_match_reference_on_near_duplicates_and_edge_cases(spark):
    rows = with_edge_case_rows(
        [*make_near_duplicate_texts(), generate_text(9, 600_000), "A b C", "a\tB  c"]
    )
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(simhash.find_near_duplicates(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    expected = [(1, text_a), (1, text_b), (4, None), (None, "no id")]
    docs_df = documents(
        spark, [*expected, *expected, (2, text_a + " more"), (None, text_b), (5, " ")]
    )
    assert_rows_equal(
        simhash.deduplicate_documents(docs_df), documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
    assert simhash.deduplicate_documents(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    groups = reference_groups(stored_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)
