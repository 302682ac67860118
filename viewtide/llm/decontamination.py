"""Detect benchmark contamination in documents with word-level Wu-Manber multi-pattern search.

The patterns are sliding windows of words from the benchmark. A shift table, keyed by the last two
words of the search window, skips positions where no pattern can end. When the shift is zero, the
same hash selects a bucket of candidate patterns, which are verified word by word.

The corpus is never shuffled. Patterns are shipped to the tasks in size-limited indexes; a
benchmark too large for one index is sharded, and the corpus is scanned once per shard.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from viewtide.llm.arrays import Table, lists, hash64, concat_tables, count_distinct_rows
from viewtide.llm.expressions import let
from viewtide.llm.staging import stored
from viewtide.llm.texts import (
    build_translation_table,
    apply_text_kernel,
    split_words,
    sanitize_text,
)

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

WINDOW_SIZE = 10
INDEX_BYTES = 32 << 20
BLOCK_SIZE = 2
# The search is vectorized over lanes of this many words, each with its own sliding window.
LANE_SIZE = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find the words in each ``text`` that match a window of a ``benchmark(item_id, text)`` item.

    Returns ``doc_id``, ``n_words``, the sorted word positions ``hit_words`` and the matched
    ``items`` as sorted strings. Only A-Z are lowercased before matching.

    An item shorter than ``window_size`` words forms a single window; an item with null text or no
    words forms none. Items with the same id count as one. An item with a null id contributes to
    ``hit_words`` but is not listed in ``items``.

    Returns one row per document row, including duplicates and rows with a null ``doc_id``. Null
    text has no words. Other columns are ignored, and text is never truncated. An empty benchmark
    matches nothing, and an empty corpus returns no rows.
    """
    scanned_df = _scan_for_contamination(
        docs, ["doc_id"], benchmark, window_size, index_bytes
    )
    return scanned_df.select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    scanned_df = _scan_for_contamination(
        docs, ["*"], benchmark, window_size, index_bytes
    )
    return scanned_df.filter(size("found.hit_words") == 0).select("row.*")


def _scan_for_contamination(
    docs: DataFrame,
    passthrough_cols: list[str],
    benchmark: DataFrame,
    window_size: int,
    index_bytes: int,
) -> DataFrame:
    windows = stored(_extract_benchmark_windows(benchmark, window_size))
    total_bytes = windows.agg(
        F.sum(octet_length(concat_ws(" ", "words", "item")))
    ).first()[0]
    num_shards = ceil((total_bytes or 1) / index_bytes)
    shard_col = pmod(xxhash64("words", "item"), lit(num_shards))

    def search_shard(shard_id: int) -> Column:
        index = Index.of(windows.filter(shard_col == shard_id).toArrow())
        schema = "n_words long, hit_words array<int>, items array<string>"
        return apply_text_kernel(col("text"), schema, lambda: index.search)

    result_df = docs.select(
        struct(*passthrough_cols).alias("row"), sanitize_text().alias("text")
    )
    result_df = result_df.withColumn("found", search_shard(0))
    for shard_id in range(1, num_shards):
        matches = shard_matches = search_shard(shard_id)
        for field in "hit_words", "items":
            merged = sort_array(array_union(f"found.{field}", shard_matches[field]))
            matches = matches.withField(field, merged)
        result_df = stored(result_df).withColumn("found", matches)
    return result_df


def _extract_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_size + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, window_size), " ")
        )

    lowercased = translate(sanitize_text(), ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    windows = explode(
        let(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), build_windows)
    )
    windows_df = benchmark.select(
        col("item_id").cast("string").alias("item"), windows.alias("words")
    )
    return windows_df.filter(col("words") != "").distinct()


class WuManberIndex:
    """Wu-Manber lookup tables for equal-length patterns, given as rows of word ids."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray) -> None:
        self.length = patterns.shape[1]
        self.block = min(BLOCK_SIZE, self.length)
        self.bits = min(patterns.size.bit_length() + 3, 26)
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        word_ids = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hash(word_ids, ends - shift)] = shift
        keys = self._bucket_key(word_ids, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.words = patterns[order]
        self.items = items[order]

    def occurrences(self, word_ids: np.ndarray) -> Iterator[Table]:
        """Yield the start position and item of every match, as one table per bucket slot."""
        ends = self._unshifted(word_ids)
        keys = self._bucket_key(word_ids, ends)
        pattern_idx, bucket_ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        while (pending := pattern_idx < bucket_ends).any():
            ends = ends[pending]
            pattern_idx = pattern_idx[pending]
            bucket_ends = bucket_ends[pending]
            windows = word_ids[ends[:, None] + np.arange(-self.length, 0)]
            is_match = (windows == self.words[pattern_idx]).all(axis=1)
            yield ends[is_match] - self.length, self.items[pattern_idx[is_match]]
            pattern_idx += 1

    def _unshifted(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate windows, where the shift is zero."""
        ends = np.arange(self.length, len(word_ids) + 1, LANE_SIZE)
        lane_ends = np.minimum(ends + LANE_SIZE, len(word_ids) + 1)
        candidates = [ends[:0]]
        while len(ends):
            shifts = self.shifts[self._block_hash(word_ids, ends)]
            candidates.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, lane_ends = ends[ends < lane_ends], lane_ends[ends < lane_ends]
        return np.concatenate(candidates)

    def _block_hash(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash64(
            word_ids[ends - self.block] << 32 | word_ids[ends - 1]
        ) >> np.uint64(64 - self.bits)

    def _bucket_key(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Concatenate the suffix and prefix hashes; the prefix splits a common suffix's bucket."""
        prefix_hash = np.zeros(len(ends), np.uint64)
        for offset in range(self.length, self.block, -1):
            prefix_hash = hash64(prefix_hash + word_ids[ends - offset].view(np.uint64))
        suffix_hash = self._block_hash(word_ids, ends)
        return suffix_hash << np.uint64(64 - self.bits) | prefix_hash >> np.uint64(
            self.bits
        )


class Index(NamedTuple):
    """One ``WuManberIndex`` per pattern length, so a short item does not reduce every shift."""

    vocabulary: pa.Array
    items: pa.Array
    tables: list[WuManberIndex]

    @classmethod
    def of(cls, windows: pa.Table) -> "Index":
        words = split_words(
            windows["words"].combine_chunks(), build_translation_table(WORD_PATTERN)
        )
        encoded = words.spaced().dictionary_encode()
        lengths = np.diff(words.bounds)
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        items = windows["item"].unique().drop_null().sort()
        item_idx = pc.index_in(windows["item"], items).fill_null(len(items)).to_numpy()
        tables = []
        for length in np.unique(lengths):
            window_idx = np.flatnonzero(lengths == length)
            patterns = word_ids[words.bounds[window_idx, None] + np.arange(length)]
            tables.append(
                WuManberIndex(patterns, item_idx[window_idx].astype(np.int64))
            )
        return cls(encoded.dictionary, items, tables)

    def search(self, texts: pa.Array) -> list:
        """Return the word count, matched word positions and matched items for each text."""
        words = split_words(texts, build_translation_table(WORD_PATTERN, lower=True))
        word_ids = pc.index_in(words.spaced(), self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        word_ids = word_ids.to_numpy().astype(np.int64)
        offsets = words.bounds
        hit_mask = np.zeros(len(word_ids), bool)
        matches = [[offsets[:0], offsets[:0]]]
        for table in self.tables:
            for starts, item_idx in table.occurrences(word_ids):
                text_idx = np.searchsorted(offsets, starts, "right") - 1
                in_bounds = starts + table.length <= offsets[text_idx + 1]
                hit_mask[starts[in_bounds, None] + np.arange(table.length)] = True
                has_item_id = in_bounds & (item_idx < len(self.items))
                matches.append(
                    count_distinct_rows(
                        [text_idx[has_item_id], item_idx[has_item_id]],
                        starts[has_item_id],
                    )[:2]
                )
        text_idx, item_idx = concat_tables(matches)
        text_idx, item_idx, _ = count_distinct_rows([text_idx, item_idx], item_idx)
        hits = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(hits, offsets)
        return [
            np.diff(offsets),
            lists(
                hit_offsets,
                (hits - np.repeat(offsets[:-1], np.diff(hit_offsets))).astype(np.int32),
            ),
            lists(
                np.searchsorted(text_idx, np.arange(len(offsets))),
                self.items.take(item_idx),
            ),
        ]
