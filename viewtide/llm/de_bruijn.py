"""Build the repeated subgraph of a corpus's de Bruijn graph, compacted into nonbranching paths.

Every k-gram of words is an edge. A repeated edge is identified by the location (text and position)
of its canonical occurrence, or "home": the earliest occurrence available when the edge is found to
repeat. Consecutive edges in a text form a walk if their canonical occurrences are also consecutive.
The graph branches only where a walk starts or ends, so the segments between those junctions are
paths that every occurrence traverses in full.

Edges are compared by a truncated hash. Equal edges always match, but hash collisions can produce
false positives, so callers must verify the resulting paths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lead,
    octet_length,
    sequence,
)

from viewtide.llm import parcels
from viewtide.llm.arrays import (
    Table,
    changes,
    expand_runs,
    lookup_prefixes,
    hash64,
    argsort_rows,
    spread,
    concat_tables,
    take,
)
from viewtide.llm.parcels import BucketRouter
from viewtide.llm.texts import (
    build_translation_table,
    split_words,
    slice_texts_by_bytes,
)
from viewtide.operators.skew import lookup_join

BUCKET_BYTES = 4 << 20
# A word plus its space takes at least two bytes, so only a bucket skewed by a hot key exceeds this.
EDGES_AT_ONCE = BUCKET_BYTES // 2
# Number of hash bits used to distinguish edges within a bucket.
KEY_BITS = 40
# Bin size, in positions of the canonical text, for the range join between walks and paths.
TILE_SIZE = 64
# An edge's first occurrence in a batch is ALONE if it is unique in that batch and REPEATED if not;
# each later occurrence is a REPEAT. Within a bucket, one first occurrence of each repeated edge is
# marked as the canonical one (HOME).
ALONE, REPEATED, REPEAT, HOME = range(4)
WALK_COLUMNS = ["row", "start", "edges", "home_row", "home_start"]

Batches = Iterator[pa.RecordBatch]


def build_walks(texts: DataFrame, k: int, key_bits: int = KEY_BITS) -> DataFrame:
    """Build walks ``(row, start, edges, home_row, home_start)`` from ``texts(row, text)``.

    ``texts`` must already be materialized.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    router = BucketRouter(total_bytes // BUCKET_BYTES + 1)

    def emit_edges(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"]):
                yield router.send(
                    *_extract_edges(batch[chunk], k, router.buckets, key_bits)
                )

    def emit_repeated_edges(batches: Batches) -> Batches:
        for _, chunks in parcels.iter_buckets(batches, EDGES_AT_ONCE):
            for source_buckets, *occurrences in _find_repeated_edges(chunks):
                yield router.send(source_buckets, occurrences)

    def emit_walks(batches: Batches) -> Batches:
        for _, chunks in parcels.iter_buckets(batches):
            columns = _merge_into_walks(concat_tables(list(chunks)))
            yield pa.record_batch(columns, names=WALK_COLUMNS)

    edges_df = router.deliver(
        texts.select("row", "text").mapInArrow(emit_edges, parcels.PACKED_BLOCK_SCHEMA)
    )
    repeated_df = router.deliver(
        edges_df.mapInArrow(emit_repeated_edges, parcels.PACKED_BLOCK_SCHEMA)
    )
    return repeated_df.mapInArrow(
        emit_walks, ", ".join(f"{name} long" for name in WALK_COLUMNS)
    )


def split_walks_into_paths(walks: DataFrame) -> DataFrame:
    """Split materialized walks at junctions into nonbranching paths with the same schema."""
    walk_start = col("home_start")
    walk_end = col("home_start") + col("edges")
    junctions = walks.select(
        "home_row", explode(array(walk_start, walk_end)).alias("from")
    ).distinct()
    next_junction = lead("from").over(Window.partitionBy("home_row").orderBy("from"))
    paths = junctions.withColumns(
        {"to": next_junction, "tile": floor(col("from") / TILE_SIZE)}
    )
    tiles = sequence(floor(walk_start / TILE_SIZE), floor((walk_end - 1) / TILE_SIZE))
    joined_df = lookup_join(
        walks.withColumn("tile", explode(tiles)), paths, ["home_row", "tile"], "inner"
    )
    return joined_df.filter(
        (col("from") >= walk_start) & (col("to") <= walk_end)
    ).select(
        "row",
        (col("start") + col("from") - walk_start).alias("start"),
        (col("to") - col("from")).alias("edges"),
        "home_row",
        col("from").alias("home_start"),
    )


def _extract_edges(
    texts: pa.RecordBatch, k: int, num_buckets: int, key_bits: int
) -> tuple[np.ndarray, Table]:
    """Return the target bucket and the record for every edge in a batch of texts.

    Only an edge's first occurrence in the batch is routed by hash, so a passage shared by most
    texts does not skew one bucket. Later occurrences store their offset from the first one and
    are routed to the batch's own source bucket.
    """
    words = split_words(texts["text"], build_translation_table())
    encoded = words.spaced().cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
    # Each pass combines two n-gram hashes, doubling the span they cover until it reaches k.
    hashes = hashes[encoded.indices.to_numpy()]
    span = 1
    while span < k:
        step = min(span, k - span)
        hashes = hash64(hash64(hashes[:-step]) + hashes[step:])
        span = span + step
    text_idx, starts = expand_runs(np.maximum(np.diff(words.bounds) - k + 1, 0))
    hashes = hashes[words.bounds[text_idx] + starts]
    rows = texts["row"].to_numpy()[text_idx]

    _, unique_idx, edge_ids, counts = np.unique(hashes, True, True, True)
    first_idx = unique_idx[edge_ids]
    source_buckets = np.repeat(spread(rows[:1], num_buckets), len(rows))
    is_first = first_idx == np.arange(len(first_idx))
    kinds = np.where(is_first, np.where(counts[edge_ids] > 1, REPEATED, ALONE), REPEAT)
    keys = np.where(is_first, (hashes >> np.uint64(64 - key_bits)).view(np.int64), 0)
    records = [
        keys,
        kinds,
        source_buckets,
        rows,
        starts,
        rows - rows[first_idx],
        starts - starts[first_idx],
    ]
    return np.where(is_first, spread(hashes, num_buckets), source_buckets), records


def _find_repeated_edges(chunks: Iterator[Table]) -> Iterator[Table]:
    """Yield the source bucket, location and canonical location of each repeated edge occurrence.

    Processes the chunks of one bucket. Only one occurrence per distinct edge is retained between
    chunks, so an edge that appears in every batch uses no more memory than any other.
    """
    retained = []
    for records in chunks:
        *repeats, row_deltas, start_deltas = take(records[2:], records[1] == REPEAT)
        candidates = concat_tables([*retained, take(records[:5], records[1] != REPEAT)])
        _, edge_ids, counts = np.unique(
            candidates[0], return_inverse=True, return_counts=True
        )
        is_unique = (counts[edge_ids] == 1) & (candidates[1] == ALONE)
        duplicates = take(candidates, ~is_unique)
        duplicates = take(
            duplicates,
            argsort_rows([np.where(duplicates[1] == HOME, 0, 1), *duplicates[3:]]),
        )
        keys, kinds, source_buckets, rows, starts = duplicates
        _, canonical_idx, edge_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        resolved = [
            source_buckets,
            rows,
            starts,
            rows[canonical_idx[edge_ids]],
            starts - starts[canonical_idx[edge_ids]],
        ]
        yield concat_tables(
            [
                take(resolved, kinds != HOME),
                [*repeats, repeats[1] - row_deltas, start_deltas],
            ]
        )
        kinds[canonical_idx] = HOME
        retained = [take(candidates, is_unique), take(duplicates, canonical_idx)]


def _merge_into_walks(occurrences: Table) -> Table:
    """Merge consecutive occurrences into walks.

    A repeat inherits the canonical location of its first occurrence in the batch.
    """
    rows, starts, canonical_rows, start_deltas = take(
        occurrences, argsort_rows(occurrences[:2])
    )
    canonical_starts = starts - start_deltas
    first_idx = lookup_prefixes([rows, starts], [canonical_rows, canonical_starts])[-1]
    first_idx = np.where(first_idx < 0, np.arange(len(first_idx)), first_idx)
    canonical_rows = canonical_rows[first_idx]
    canonical_starts = canonical_starts[first_idx]
    indices = np.arange(len(rows))
    walk_offsets = np.flatnonzero(
        changes([rows, canonical_rows, starts - indices, canonical_starts - indices])
    )
    edge_counts = np.diff(walk_offsets, append=len(rows))
    return [
        rows[walk_offsets],
        starts[walk_offsets],
        edge_counts,
        canonical_rows[walk_offsets],
        canonical_starts[walk_offsets],
    ]
