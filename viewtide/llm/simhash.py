"""SimHash near-duplicate detection. Grouping shuffles only ids and 64-bit fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, sha2, struct, unhex

from viewtide.llm import gray_index
from viewtide.llm.arrays import expand_runs
from viewtide.llm.staging import stored
from viewtide.llm.texts import (
    build_translation_table,
    apply_text_kernel,
    split_words,
    sanitize_text,
)
from viewtide.operators.graphs import contract_to_stars
from viewtide.operators.skew import lookup_join

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, its group's smallest ``doc_id``.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. A
    text with fewer than ``shingle_size`` words forms one shingle. A null or wordless text has
    fingerprint zero and is grouped like any other. Each input row produces one output row, and rows
    are grouped by text only, not by a shared id. Null ids sort last. Other columns are ignored.
    Texts are never truncated, and empty input produces no rows.
    """
    fingerprints_df = stored(
        docs.select(
            "doc_id", fingerprint(sanitize_text(), shingle_size).alias("fingerprint")
        )
    )
    representatives_df = _select_group_representatives(
        fingerprints_df, col("doc_id"), max_distance
    )
    grouped_df = lookup_join(
        fingerprints_df, representatives_df, "fingerprint", "inner"
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def deduplicate_documents(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, choosing the smallest ``doc_id``."""
    row_hash = unhex(
        sha2(concat_ws(":", isnull("doc_id"), "doc_id", sanitize_text()), 256)
    )
    sort_key = struct(
        isnull("doc_id").alias("nameless"), "doc_id", row_hash.alias("identity")
    )
    fingerprints_df = docs.select(
        sort_key.alias("rank"),
        fingerprint(sanitize_text(), shingle_size).alias("fingerprint"),
    )
    representatives_df = _select_group_representatives(
        stored(fingerprints_df), col("rank"), max_distance
    ).select("first.identity")
    # Spark also applies this window limit before the shuffle, so exact duplicates are pruned map-side.
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    hashed_df = docs.select(struct("*").alias("row"), row_hash.alias("identity"))
    unique_df = hashed_df.withColumn("copy", row_number).filter("copy = 1")
    return unique_df.join(
        representatives_df.distinct(), "identity", "left_semi"
    ).select("row.*")


def fingerprint(text: Column, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    A-Z are lowercased, a shingle's words are joined by one space, and repeated shingles all count.
    """
    translation_table = build_translation_table(lower=True)

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, translation_table)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        text_indices, positions = expand_runs(shingle_counts)
        first_words = words.bounds[text_indices] + positions
        starts = words.starts[first_words].tolist()
        stops = (
            words.starts[
                first_words + np.minimum(word_counts, shingle_size)[text_indices]
            ]
            - 1
        ).tolist()
        shingles = map(words.data.__getitem__, map(slice, starts, stops))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        # Building a histogram for each of the eight bytes is cheaper than counting all 64 bits.
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        bit_counts = np.hstack(
            [
                np.bincount(
                    text_indices * 256 + byte, minlength=len(texts) * 256
                ).reshape(-1, 256)
                @ byte_to_bits
                for byte in hashes.view(np.uint8).reshape(-1, 8).T
            ]
        )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        return [majority_bits.view("<i8").ravel()]

    return apply_text_kernel(text, "fingerprint long", lambda: compute_fingerprints)[
        "fingerprint"
    ]


def _select_group_representatives(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the minimum ``sort_key`` in its group."""
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    star_edges_df = contract_to_stars(
        gray_index.find_similarity_edges(
            distinct_df.select("fingerprint"), max_distance
        )
    )
    joined_df = distinct_df.join(
        star_edges_df, col("fingerprint") == col("high"), "left"
    )
    members_df = joined_df.select(
        "fingerprint", "first", coalesce("low", "fingerprint").alias("root")
    )
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("first"))
    return lookup_join(
        members_df.drop("first"), representatives_df, "root", "inner"
    ).drop("root")
