"""Link 64-bit fingerprints within a Hamming distance using a Gray-ordered hierarchical index.

When sorted by Gray rank, adjacent fingerprints share many bits. Each index node stores the masked
bit pattern common to all its descendants, and a search prunes a node as soon as the Hamming
distance accumulated from the root exceeds the threshold (Tang et al., EDBT 2015).

Fingerprints within the threshold match exactly on some blocks of bits, so Spark sorts them once
per combination of blocks, by those bits and then by Gray rank. The sorted data is split into pages
of bounded size, regardless of how many fingerprints share a blocking key. Spark generates and
prunes candidate page pairs, and tasks search the index within each page.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from viewtide.llm.arrays import changes
from viewtide.llm.parcels import iter_rows
from viewtide.llm.staging import stored

FINGERPRINT_BITS = 64
PAGE_SIZE = 4096
FAN_OUT = 4
MAX_VISITS_PER_BATCH = 1 << 17
# Require more matching blocks until at most about this many fingerprints share a key by chance.
MAX_RANDOM_CANDIDATES = 512
MAX_MATCHING_BLOCKS = 4

PAGE_SCHEMA = (
    "blocks long, ends array<long>, mask long, pattern long, fingerprints array<long>"
)


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``(high, low)`` edges connecting fingerprints within ``max_distance`` bits.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Each task reduces
    its matches to a spanning forest, which preserves the connected components exactly without
    emitting every pair in a large cluster of near-duplicates.
    """
    fingerprint = col("fingerprint")
    block_masks = choose_block_masks(max_distance, fingerprints.count())
    exploded = fingerprints.withColumn(
        "blocks", explode(lit(block_masks).cast("array<long>"))
    )
    keyed = exploded.withColumn("key", fingerprint.bitwiseAND(col("blocks")))
    sort_cols = ["blocks", "key", "rank"]
    ranked = keyed.withColumn("rank", gray_rank(fingerprint))
    ordered = (
        ranked.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("rank")
    )
    pages = ordered.mapInArrow(
        lambda batches: _build_pages(batches, page_size), PAGE_SCHEMA
    )
    pages = stored(pages.withColumn("page", monotonically_increasing_id()))

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield _build_spanning_forest(
                row["fingerprints"], row["probes"], row["blocks"], max_distance
            )

    single_pages = pages.select(
        "blocks", "fingerprints", array().cast("array<long>").alias("probes")
    )
    candidates = single_pages.unionByName(
        _find_candidate_page_pairs(pages, max_distance)
    )
    return candidates.mapInArrow(search_pages, "high long, low long").distinct()


def choose_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one."""
    num_matching = 1
    while num_matching < MAX_MATCHING_BLOCKS:
        if (
            num_fingerprints
            >> (FINGERPRINT_BITS * num_matching // (max_distance + num_matching))
            <= MAX_RANDOM_CANDIDATES
        ):
            break
        num_matching += 1
    num_blocks = max_distance + num_matching
    bounds = [1 << FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)]
    masks = map(
        sum, combinations([high - low for low, high in pairwise(bounds)], num_matching)
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def gray_rank(code: Column) -> Column:
    """Return a code's index in the reflected Gray sequence, shifted into the signed range."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(call_function("shiftrightunsigned", acc, shift))

    return aggregate(lit([1, 2, 4, 8, 16, 32]), code, xor_shift).bitwiseXOR(
        -(1 << FINGERPRINT_BITS - 1)
    )


def _build_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_masks, keys, values = (
            batch[name].to_numpy() for name in ("blocks", "key", "fingerprint")
        )
        is_page_start = changes([block_masks, np.arange(len(block_masks)) // page_size])
        for start, stop in pairwise([*np.flatnonzero(is_page_start), len(block_masks)]):
            page = values[start:stop]
            yield pa.record_batch(
                {
                    "blocks": [block_masks[start]],
                    "ends": [np.unique(keys[[start, stop - 1]])],
                    "mask": [~np.bitwise_or.reduce(page ^ page[0])],
                    "pattern": [page[0]],
                    "fingerprints": [page],
                }
            )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair pages that share a boundary key, pruning those whose bit patterns differ too much."""
    left = pages.select(
        "blocks", explode("ends").alias("key"), "page", "mask", "pattern"
    )
    right = left.toDF("blocks", "key", "other", "other_mask", "other_pattern")
    min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    is_candidate = (col("page") < col("other")) & (min_distance <= max_distance)
    pairs = left.join(right, ["blocks", "key"]).filter(is_candidate)
    contents = pages.select("page", "fingerprints")
    joined = pairs.join(contents, "page").join(
        contents.toDF("other", "probes"), "other"
    )
    return joined.repartition("page", "other").select(
        "blocks", "fingerprints", "probes"
    )


def _build_tree_levels(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a page's index as ``(patterns, masks)`` per level, leaves first.

    A node's mask excludes the bits already covered by its ancestors.
    """
    levels, masks = [], np.full(len(values), -1)
    while len(values) > 1:
        parents = np.arange(len(values)) // FAN_OUT
        starts = np.arange(0, len(values), FAN_OUT)
        parent_masks = np.bitwise_and.reduceat(
            masks & ~(values ^ values[starts][parents]), starts
        )
        levels.append((values, masks & ~parent_masks[parents]))
        values, masks = values[starts], parent_masks
    return [*levels, (values, masks)]


def _find_matches(
    page: np.ndarray, probes: np.ndarray, block_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe and page indices that match under ``block_mask`` and are within ``max_distance``."""
    levels = _build_tree_levels(page)
    zeros = np.zeros(len(probes), np.int64)
    stack = [(len(levels) - 1, np.arange(len(probes)), zeros, zeros)]
    while stack:
        level, probe_idx, node_idx, distances = stack.pop()
        patterns, masks = levels[level]
        diff_bits = (probes[probe_idx] ^ patterns[node_idx]) & masks[node_idx]
        distances = distances + np.bitwise_count(diff_bits.view(np.uint64))
        matches = np.flatnonzero(
            (distances <= max_distance) & (diff_bits & block_mask == 0)
        )
        if level == 0:
            yield probe_idx[matches], node_idx[matches]
            continue
        for start in range(0, len(matches), MAX_VISITS_PER_BATCH // FAN_OUT):
            parent = np.repeat(
                matches[start : start + MAX_VISITS_PER_BATCH // FAN_OUT], FAN_OUT
            )
            child = node_idx[parent] * FAN_OUT + np.arange(len(parent)) % FAN_OUT
            exists = child < len(levels[level - 1][0])
            stack.append(
                (
                    level - 1,
                    probe_idx[parent[exists]],
                    child[exists],
                    distances[parent[exists]],
                )
            )


def _build_spanning_forest(
    page: list[int], probes: list[int], block_mask: int, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches between two pages, or within one if ``probes`` is empty."""
    values = np.array(page + probes, np.int64)
    probe_offset = len(page) if probes else 0
    roots = np.arange(len(values))
    for src, dst in _find_matches(
        values[: len(page)], values[probe_offset:], block_mask, max_distance
    ):
        src = src + probe_offset
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    edges = np.stack([values, values[roots]])[:, roots != np.arange(len(values))]
    return pa.record_batch({"high": edges.max(axis=0), "low": edges.min(axis=0)})
