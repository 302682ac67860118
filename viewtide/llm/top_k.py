"""Exact top-k search by integer inner product, using block-max pruning.

Each vector component is treated as a term. Vectors are sorted by id and split into blocks, and
each block stores the maximum and minimum weight of every term. Summed over a query's terms, these
give an upper bound on every score in the block. A query visits blocks in descending order of
bound, scores them using their forward index, and terminates at the first bound below its k-th
score (Mallia, Suel and Tonellotto, SIGIR 2024).

Spark range-partitions the vectors into segments and hashes the queries into groups, both of
bounded size. Each task searches one segment for one group and emits up to k rows per query.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
)

from viewtide.llm.arrays import expand_runs
from viewtide.llm.staging import stored

QUANTIZATION_SCALE = 256
BLOCK_SIZE = 16
SEGMENT_SIZE = 8192
GROUP_SIZE = 4096
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def quantize(embeddings: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Quantize each ``embedding`` to floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped. Other
    columns are ignored.
    """
    values = col("embedding").cast("array<double>")

    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    valid_df = embeddings.filter(isnotnull("vec_id") & forall(values, is_finite))
    vector = transform(values, lambda value: floor(value * scale))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    segment_size: int = SEGMENT_SIZE,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``(query_id, rank, vec_id, score)``.

    Both inputs come from ``quantize``. Ties are broken by ascending ``vec_id``. Every row is a
    candidate, including duplicates, except for rows with the query's own id. Queries are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Scores are
    clamped to the int64 range. The result is empty if there are no queries or no candidates.
    """
    queries = stored(queries.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    num_groups = ceil(max(queries.count(), 1) / group_size)
    # The row id lets range partitioning split rows that share a vec_id across partitions.
    vectors = stored(vectors.withColumn("row", monotonically_increasing_id()))
    num_segments = ceil(max(vectors.count(), 1) / segment_size)
    partitioned = vectors.repartitionByRange(num_segments, "vec_id", "row")
    index = stored(
        partitioned.select("vec_id", "vector", spark_partition_id().alias("segment"))
    )
    last_segment = index.agg(F.max("segment")).first()[0] or 0

    query_df = queries.withColumn("group", pmod(F.hash("vec_id"), lit(num_groups)))
    query_df = query_df.withColumn(
        "segment", explode(sequence(lit(0), lit(last_segment)))
    )
    candidate_df = index.withColumn(
        "group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    cogrouped = candidate_df.groupBy("segment", "group").cogroup(
        query_df.groupBy("segment", "group")
    )
    matches = cogrouped.applyInArrow(
        lambda segment, query_group: _search_segment(segment, query_group, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_segment(segment: pa.Table, query_group: pa.Table, k: int) -> pa.Table:
    segment = segment.sort_by("vec_id")
    ids = segment["vec_id"].to_numpy()
    query_ids = query_group["vec_id"].to_numpy()
    weights, queries = _to_matrices(segment["vector"], query_group["vector"])
    # Pad the last block by repeating its last row, which does not change its bounds.
    positions = np.arange(ceil(len(ids) / BLOCK_SIZE) * BLOCK_SIZE).reshape(
        -1, BLOCK_SIZE
    )
    block_rows = np.minimum(positions, len(ids) - 1)
    forward_index = weights[block_rows]
    upper_bounds = _to_int_scores(
        np.maximum(queries, 0) @ forward_index.max(axis=1).T
        + np.minimum(queries, 0) @ forward_index.min(axis=1).T
    )

    # Running top-k per query, best first. Row index len(ids) is the sentinel for an empty entry.
    top_rows = np.full((len(queries), k), len(ids))
    top_scores = np.full((len(queries), k), LOWEST)
    active = np.arange(len(queries))
    for blocks in np.argsort(upper_bounds, axis=1).T[::-1]:
        active = active[upper_bounds[active, blocks[active]] >= top_scores[active, -1]]
        if not len(active):
            break
        scores = _to_int_scores(
            forward_index[blocks[active]] @ queries[active, :, None]
        )[..., 0]
        can_improve = scores.max(axis=1) >= top_scores[active, -1]
        query_idx = active[can_improve]
        block_idx = blocks[active[can_improve]]
        eligible = (positions[block_idx] < len(ids)) & (
            ids[block_rows[block_idx]] != query_ids[query_idx, None]
        )
        rows = np.hstack(
            [top_rows[query_idx], np.where(eligible, positions[block_idx], len(ids))]
        )
        scores = np.hstack(
            [top_scores[query_idx], np.where(eligible, scores[can_improve], LOWEST)]
        )
        top_idx = np.lexsort((rows, ~scores), axis=1)[:, :k]
        top_rows[query_idx] = np.take_along_axis(rows, top_idx, 1)
        top_scores[query_idx] = np.take_along_axis(scores, top_idx, 1)

    query_idx, rank_idx = np.nonzero(top_rows < len(ids))
    columns = (
        query_ids[query_idx],
        ids[top_rows[query_idx, rank_idx]],
        top_scores[query_idx, rank_idx],
    )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vectors to equal-width matrices, in the fastest dtype that keeps products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(length.max(initial=0)) for length in lengths)
    max_abs = max(
        max(int(flat.max(initial=0)), -int(flat.min(initial=0))) for flat in values
    )
    score_bound = width * max_abs**2
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    matrices = [np.zeros((len(length), width), dtype) for length in lengths]
    for matrix, length, flat in zip(matrices, lengths, values):
        matrix[expand_runs(length)] = flat.astype(dtype)
    return matrices


def _to_int_scores(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, LOWEST, HIGHEST)
    return scores.astype(np.int64)
