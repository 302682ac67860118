"""Fit a word-level Katz backoff language model on a full corpus and score texts with it.

Counts are Good-Turing discounted, and each context's backoff weight normalizes its probabilities
to exactly one. All unknown words are treated as a single event, which receives the mass freed by
discounting unigrams. No n-grams are pruned. The model is kept in sharded tables, and tokens are
shuffled to their shard for scoring.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    log10,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm import parcels
from viewtide.llm.arrays import (
    Table,
    changes,
    lists,
    sizes_to_offsets,
    to_single_row_list,
    argsort_rows,
    concat_tables,
    take,
    count_distinct_rows,
)
from viewtide.llm.katz_shards import (
    ShardLayout,
    Shard,
    derive_ngram_counts,
    good_turing_discounts,
    count_of_counts,
)
from viewtide.llm.parcels import BucketRouter, iter_rows, pack, unpack
from viewtide.llm.staging import staged, stored
from viewtide.llm.word_ids import TokenizedCorpus, WordFrequencies, Vocabulary
from viewtide.operators.skew import lookup_join

NGRAM_ORDER = 3
SHARD_TOKENS = 750_000
# Use smaller shards for a small corpus, so that none holds more than this fraction of the tokens.
SHARD_FRACTION = 1 / 128
MIN_SHARD_TOKENS = 20_000
# Score the shards in this many passes, so that only one pass's shuffle data is on disk at a time.
NUM_PASSES = 3
MIN_SHARDS_PER_PASS = 20

Batches = Iterator[pa.RecordBatch]


class KatzModel(NamedTuple):
    """A fitted Katz backoff model.

    ``counts`` and ``weights`` have one row per shard; ``split_weights`` has one per split context.
    """

    vocabulary: Vocabulary
    layout: ShardLayout
    discounts: np.ndarray
    counts: DataFrame
    weights: DataFrame
    split_weights: DataFrame


def fit(
    corpus: TokenizedCorpus, order: int = NGRAM_ORDER, shard_tokens: int = SHARD_TOKENS
) -> KatzModel:
    """Fit a model of the given ``order`` (at least 2) on all training texts of a tokenized corpus."""
    frequencies = corpus.vocabulary.frequencies
    capacity = min(
        shard_tokens, max(MIN_SHARD_TOKENS, int(frequencies.tokens * SHARD_FRACTION))
    )
    layout = ShardLayout(order, capacity, frequencies)
    counts = stored(_count(corpus.blocks, layout))
    unigram_histogram = count_of_counts(frequencies.counts, np.diff(frequencies.starts))
    ngram_histograms = np.zeros((order - 1) * len(unigram_histogram))
    for pos, total in (
        counts.select(posexplode("spectra")).groupBy("pos").sum("col").collect()
    ):
        ngram_histograms[pos] = total
    discounts = np.array(
        [
            good_turing_discounts(hist)
            for hist in (unigram_histogram, *ngram_histograms.reshape(order - 1, -1))
        ]
    )
    weights, split_weights = (
        stored(step(counts, layout, discounts))
        for step in (_compute_backoff_weights, _compute_split_context_weights)
    )
    return KatzModel(
        corpus.vocabulary, layout, discounts, counts, weights, split_weights
    )


def score(model: KatzModel, corpus: TokenizedCorpus) -> DataFrame:
    """Score every text of a corpus that was tokenized with the model's vocabulary.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the
    log10 probability under an add-one smoothed unigram model) and ``score`` (the log10 probability
    under the Katz model).

    A null or empty text consists of just its end token. Each input row produces one output row,
    duplicate training rows are counted each time, and null ids are kept. With no training data,
    every token is unknown and has probability 1, so both scores are 0. Other columns are ignored.
    Texts are never truncated, and empty input produces no rows.
    """
    num_passes = min(NUM_PASSES, model.layout.shards // MIN_SHARDS_PER_PASS + 1)
    # Replicate shards skewed by one very frequent n-gram, so that several tasks can score them.
    num_replicas = ceil(col("tokens") / (4 * model.layout.capacity)).alias("copies")
    skewed_shards = stored(
        model.counts.select("bucket", num_replicas).where("copies > 1")
    )
    partial_scores = [
        _score_pass(model, corpus.blocks, skewed_shards, i, num_passes)
        for i in range(num_passes)
    ]
    scores = (
        reduce(DataFrame.union, partial_scores)
        .groupBy("row")
        .agg(F.sum("score").alias("score"))
    )
    return (
        _compute_text_stats(corpus.blocks, model.layout.frequencies)
        .join(scores, "row")
        .drop("row")
    )


def _count(blocks: DataFrame, layout: ShardLayout) -> DataFrame:
    router = BucketRouter(layout.shards)

    def count_and_route(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            ngrams = take(
                layout.ngrams(block), np.repeat(block["training"], block["lengths"])
            )
            partial_counts = count_distinct_rows(
                ngrams, np.ones(len(ngrams[0]), np.int64)
            )
            yield router.send(layout.shard_of(partial_counts[:-1]), partial_counts)

    def merge_counts(batches: Batches) -> Batches:
        for shard_id, chunks in parcels.iter_buckets(batches):
            merged = []
            for chunk in chunks:
                *ngrams, counts = concat_tables([*merged, chunk])
                merged = [count_distinct_rows(ngrams, counts)]
            tables = derive_ngram_counts(*merged)
            yield pa.record_batch(
                {
                    "bucket": [shard_id],
                    "tokens": [tables[0][-1].sum()],
                    "spectra": [
                        np.concatenate([count_of_counts(table[-1]) for table in tables])
                    ],
                    "ngrams": [[pack(table) for table in tables]],
                }
            )

    shuffled = router.deliver(
        blocks.mapInArrow(count_and_route, parcels.PACKED_BLOCK_SCHEMA)
    )
    schema = "bucket long, tokens long, spectra array<long>, ngrams array<binary>"
    return shuffled.mapInArrow(merge_counts, schema)


def _compute_backoff_weights(
    counts: DataFrame, layout: ShardLayout, discounts: np.ndarray
) -> DataFrame:
    def compute_weights(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            totals, backoffs = zip(*Shard(layout, discounts, row["ngrams"]).weights())
            yield pa.record_batch(
                {
                    "bucket": [row["bucket"]],
                    "totals": [[pack([column]) for column in totals]],
                    "backoffs": [
                        [zstandard.compress(column.tobytes()) for column in backoffs]
                    ],
                }
            )

    return counts.mapInArrow(
        compute_weights, "bucket long, totals array<binary>, backoffs array<binary>"
    )


def _compute_split_context_weights(
    counts: DataFrame, layout: ShardLayout, discounts: np.ndarray
) -> DataFrame:
    """Compute the ``total`` and ``backoff`` weight of each context that spans several shards."""
    key_cols = _context_column_names(layout)
    sum_cols = ["count", "freed", "covered"]

    def compute_partial_sums(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            shard = Shard(layout, discounts, row["ngrams"], only_split=True)
            for length in shard.ngrams:
                contexts, *sums = shard.context_sums(length)
                yield pa.record_batch(
                    [*_pad_contexts(contexts, layout), *sums], names=key_cols + sum_cols
                )

    schema = f"{_long_columns_ddl(key_cols)}, count long, freed double, covered double"
    summed = counts.mapInArrow(compute_partial_sums, schema).groupBy(*key_cols)
    summed = summed.agg(*(F.sum(name).alias(name) for name in sum_cols))
    pseudocount = (col("freed") == 0).cast("long")
    summed = summed.withColumns(
        {"total": col("count") + pseudocount, "freed": col("freed") + pseudocount}
    )
    # A context's parent drops its oldest word, so full-length contexts are never parents.
    words = array_remove(array(*reversed(key_cols)), -1)
    short_contexts = summed.where(col(key_cols[0]) == -1)
    parents = short_contexts.select(
        words.alias("parent"), col("total").alias("parent_total")
    )
    children = summed.withColumn("parent", F.slice(words, 1, size(words) - 1))
    unigram_total = int(Shard(layout, discounts, []).unigram_total)
    unseen_mass = 1 - col("covered") / coalesce("parent_total", lit(unigram_total))
    backoff = (col("freed") / col("total") / unseen_mass).alias("backoff")
    return lookup_join(children, stored(parents), "parent", "left").select(
        *key_cols, "total", backoff
    )


def _score_pass(
    model: KatzModel,
    blocks: DataFrame,
    skewed_shards: DataFrame,
    pass_idx: int,
    num_passes: int,
) -> DataFrame:
    """Compute each text's partial ``score`` from the tokens whose shards belong to this pass."""
    layout = model.layout
    discounts = model.discounts
    key_cols = _context_column_names(model.layout)
    schema = f"{_long_columns_ddl(key_cols)}, seen boolean, row array<long>, score array<double>"
    router = BucketRouter(layout.shards)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def route_ngrams(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            ngrams = layout.ngrams(block)
            shard_ids = layout.shard_of(ngrams)
            selected = np.flatnonzero(shard_ids % num_passes == pass_idx)
            selected = selected[argsort_rows(take(ngrams[:2], selected))]
            records = take(
                [*ngrams, np.repeat(block["rows"], block["lengths"])], selected
            )
            yield router.send(shard_ids[selected], records)

    def score_partition(batches: Batches) -> Batches:
        for _, rows in groupby(iter_rows(batches), itemgetter("bucket", "copy")):
            for columns in _score_shard(layout, discounts, rows):
                nulls = dict.fromkeys(arrow_schema.names, pa.nulls(len(columns["row"])))
                yield pa.record_batch(nulls | columns).cast(arrow_schema)

    num_replicas = coalesce("copies", lit(1))
    tables = model.counts.select("bucket", "ngrams").unionByName(model.weights, True)
    tables = lookup_join(
        tables.where(col("bucket") % num_passes == pass_idx),
        skewed_shards,
        "bucket",
        "left",
    )
    tables = tables.withColumn("copy", explode(sequence(lit(0), num_replicas - 1)))
    queries = router.relay(blocks.mapInArrow(route_ngrams, parcels.PACKED_BLOCK_SCHEMA))
    queries = lookup_join(queries, skewed_shards, "bucket", "left")
    queries = queries.withColumn("copy", pmod(xxhash64("payload"), num_replicas))
    colocated = tables.unionByName(queries, True).repartition("bucket", "copy")
    colocated = colocated.sortWithinPartitions("bucket", "copy", isnotnull("payload"))
    with staged(colocated.mapInArrow(score_partition, schema)) as terms:
        local_scores = terms.where("seen IS NULL").select(
            inline(arrays_zip("row", "score"))
        )
        split_scores = lookup_join(
            terms.where("seen IS NOT NULL"), model.split_weights, key_cols, "inner"
        )
        log_weight = when(col("seen"), -log10("total")).otherwise(log10("backoff"))
        split_scores = split_scores.select("row", log_weight.alias("score")).withColumn(
            "row", explode("row")
        )
        return stored(
            local_scores.union(split_scores)
            .groupBy("row")
            .agg(F.sum("score").alias("score"))
        )


def _score_shard(
    layout: ShardLayout, discounts: np.ndarray, rows: Iterator[dict]
) -> Iterator[dict]:
    """Score one shard's tokens. Its model tables, if any, must precede the tokens in ``rows``.

    Yields column dicts of per-text score sums, and of texts that still need a split context's weight.
    """
    shard = Shard.empty(layout, discounts)
    weights = list(shard.weights())
    for is_table, group in groupby(rows, lambda row: row["payload"] is None):
        if is_table:
            shard_data = {
                name: value for row in group for name, value in row.items() if value
            }
            shard = Shard(layout, discounts, shard_data["ngrams"])
            weights = [
                (*unpack(totals), np.frombuffer(zstandard.decompress(backoffs)))
                for totals, backoffs in zip(
                    shard_data["totals"], shard_data["backoffs"]
                )
            ]
        else:
            for chunk in parcels.iter_record_chunks(group):
                *ngrams, row_ids = take(chunk, argsort_rows(chunk[:2]))
                log_probs, match_lengths = shard.log_probabilities(ngrams, weights)
                scored_ids, sums = count_distinct_rows([row_ids], log_probs)
                yield {
                    "row": to_single_row_list(scored_ids),
                    "score": to_single_row_list(sums),
                }
                pending = take(
                    [*ngrams[:-1], match_lengths, row_ids], layout.is_split(ngrams[0])
                )
                yield from (
                    _group_pending_by_context(pending, n, layout)
                    for n in range(1, layout.order)
                )


def _group_pending_by_context(pending: Table, length: int, layout: ShardLayout) -> dict:
    """Group row ids by the context of ``length`` reached in backoff and whether it matched (``seen``)."""
    *context, match_lengths, row_ids = pending
    *keys, row_ids = take(
        [*context[:length], match_lengths == length, row_ids], match_lengths <= length
    )
    *keys, row_ids = take([*keys, row_ids], argsort_rows(keys))
    starts = np.flatnonzero(changes(keys))
    *contexts, seen = take(keys, starts)
    context_columns = dict(
        zip(_context_column_names(layout), _pad_contexts(contexts, layout))
    )
    return {
        **context_columns,
        "seen": seen,
        "row": lists(np.append(starts, len(row_ids)), row_ids),
    }


def _compute_text_stats(blocks: DataFrame, frequencies: WordFrequencies) -> DataFrame:
    def compute_stats(batches: Batches) -> Batches:
        for block in iter_rows(batches):
            counts = frequencies.of(*unpack(block["tokens"]))
            offsets = sizes_to_offsets(block["lengths"])
            unigram_log_probs = np.log10(
                (counts + 1) / (frequencies.tokens + frequencies.words + 1)
            )
            yield pa.record_batch(
                {
                    "row": block["rows"],
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "n_tokens": block["lengths"],
                    "n_known": np.add.reduceat(
                        counts > 0, offsets[:-1], dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(unigram_log_probs, offsets[:-1]),
                }
            )

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double"
    return blocks.mapInArrow(compute_stats, schema)


def _context_column_names(layout: ShardLayout) -> list[str]:
    """Return the column names for a context's words, oldest first."""
    return [f"back_{lag}" for lag in range(layout.order - 1, 0, -1)]


def _pad_contexts(contexts: Table, layout: ShardLayout) -> Table:
    """Order context columns to match ``_context_column_names``, left-padding short ones with -1."""
    return [np.full(len(contexts[0]), -1)] * (
        layout.order - 1 - len(contexts)
    ) + contexts[::-1]


def _long_columns_ddl(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)
