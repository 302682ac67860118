"""NumPy helpers for executor-side code. A table is a list of equal-length int64 columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

Table = Sequence[np.ndarray]

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed unsigned 64-bit hash of each integer."""
    hashed = values.astype(np.uint64) * GOLDEN_RATIO_64
    hashed ^= hashed >> np.uint64(32)
    hashed *= GOLDEN_RATIO_64
    hashed ^= hashed >> np.uint64(29)
    return hashed


def spread(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash each value into ``[0, num_buckets)`` by multiply-shift, which is cheaper than modulo."""
    return (hash64(values) >> np.uint64(32)).view(np.int64) * num_buckets >> 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``max_size``; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_row_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """Wrap all ``values`` in a single-row Arrow list array."""
    return lists([0, len(values)], values)


def take(table: Table, rows: np.ndarray | slice) -> list[np.ndarray]:
    """Select the given rows from every column of a table."""
    return [column[rows] for column in table]


def concat_tables(tables: Sequence[Table]) -> list[np.ndarray]:
    """Concatenate tables row-wise."""
    return [np.concatenate(columns) for columns in zip(*tables)]


def changes(table: Table) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(table[0]), bool)
    changed[:1] = True
    for column in table:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def argsort_rows(table: Table) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers, packing keys to reduce sorts."""
    keys = table[0]
    for column in table[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            if len(keys) * radix >= 2**63:
                return np.lexsort(table[::-1])
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return np.argsort(keys)


def count_distinct_rows(table: Table, weights: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct rows, with their summed weights as an extra column."""
    order = argsort_rows(table)
    sorted_table = take(table, order)
    group_starts = np.flatnonzero(changes(sorted_table))
    return [
        *take(sorted_table, group_starts),
        np.add.reduceat(weights[order], group_starts),
    ]


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def lookup_prefixes(table: Table, queries: Table) -> list[np.ndarray]:
    """Look up every prefix of each query row in a sorted table of non-negative integers.

    Array k of the result holds each query row's index among the table's distinct prefixes
    (columns 0 to k), or -1 if there is no match.
    """
    prefix_ids = np.zeros(len(table[0]), np.int64)
    matches = [np.zeros(len(queries[0]), np.int64)]
    for column, query_column in zip(table, queries):
        radix = max(column.max(initial=0), query_column.max(initial=0)) + 1
        keys = prefix_ids * radix + column
        is_new_prefix = changes([keys])
        matches.append(
            lookup_sorted(keys[is_new_prefix], matches[-1] * radix + query_column)
        )
        prefix_ids = np.cumsum(is_new_prefix) - 1
    return matches[1:]
