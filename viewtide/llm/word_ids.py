"""Tokenize a corpus into blocks of word ids, assigned in descending order of frequency.

Only each block's distinct words are joined with the vocabulary, so a common word costs one row per
block. Because ids are ordered by count, a small run-length encoded table maps an id to its count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
)

from viewtide.llm.arrays import sizes_to_offsets, to_single_row_list
from viewtide.llm.parcels import iter_rows, pack, unpack
from viewtide.llm.staging import staged, stored
from viewtide.llm.texts import (
    build_translation_table,
    split_words,
    slice_texts_by_bytes,
    sanitize_text,
)
from viewtide.operators.skew import lookup_join

BLOCK_BYTES = 6 << 20
UNKNOWN_ID = 0
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""

TEXT_METADATA_SCHEMA = "rows array<long>, doc_ids array<long>, training array<boolean>, lengths array<long>"


class WordFrequencies(NamedTuple):
    """Run-length encoded word counts, indexed by word id.

    Each id in ``[starts[i], starts[i + 1])`` occurs ``counts[i]`` times, and ``end`` is the id of
    the end-of-text token. A corpus of N tokens has fewer than sqrt(2 N) distinct counts, which
    bounds the size of this table.
    """

    starts: np.ndarray
    counts: np.ndarray
    end: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.starts, ids, "right") - 1]

    @property
    def tokens(self) -> int:
        return int(self.counts @ np.diff(self.starts))

    @property
    def words(self) -> int:
        return int(self.starts[-1]) - 1


class Vocabulary(NamedTuple):
    """The ``ids(word, id)`` lookup table of all training words, and their frequencies."""

    ids: DataFrame
    frequencies: WordFrequencies


class TokenizedCorpus(NamedTuple):
    """Blocks of whole texts and the vocabulary used to encode them.

    Each block holds packed ``tokens`` plus a row id, doc id, training flag and length per text.
    """

    blocks: DataFrame
    vocabulary: Vocabulary


def tokenize(
    docs: DataFrame,
    training: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> TokenizedCorpus:
    """Encode each full ``text`` as word ids followed by an end token, lowercasing only A-Z.

    If no ``vocabulary`` is given, one is built from the rows where ``training`` is true.
    """
    texts = docs.select(
        monotonically_increasing_id().alias("rows"),
        col("doc_id").cast("long").alias("doc_ids"),
        coalesce(lit(training), lit(False)).alias("training"),
        sanitize_text().alias("text"),
    )
    schema = f"{TEXT_METADATA_SCHEMA}, tokens binary, block long, word array<string>, count array<long>"
    with staged(texts.mapInArrow(_tokenize_with_local_ids, schema)) as local_blocks:
        if vocabulary is None:
            vocabulary = _build_vocabulary(
                local_blocks.select(inline(arrays_zip("word", "count")))
            )
        words = local_blocks.select("block", posexplode("word").alias("slot", "word"))
        # Distinct words are evenly distributed, so a shuffle hash join is safe and avoids a sort.
        known_words = lookup_join(
            words, vocabulary.ids.hint("shuffle_hash"), "word", "inner"
        )
        id_mappings = known_words.groupBy("block").agg(
            collect_list("slot").alias("slots"), collect_list("id").alias("ids")
        )
        with staged(id_mappings) as id_mappings:
            joined = local_blocks.drop("word", "count").join(
                id_mappings, "block", "left"
            )
            blocks = stored(
                joined.mapInArrow(
                    _remap_to_global_ids, f"{TEXT_METADATA_SCHEMA}, tokens binary"
                )
            )
    return TokenizedCorpus(blocks, vocabulary)


def _tokenize_with_local_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield dictionary-encoded blocks, each with its own word list and training word counts."""
    translation_table = build_translation_table(lower=True)
    for batch in batches:
        for text_slice in slice_texts_by_bytes(batch["text"], BLOCK_BYTES):
            texts = batch[text_slice]
            words = split_words(texts["text"], translation_table)
            encoded = words.spaced().dictionary_encode()
            lengths = np.diff(words.bounds) + 1
            local_vocab = pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string())
            local_ids = np.insert(
                encoded.indices.to_numpy(), words.bounds[1:], len(local_vocab)
            )
            training_mask = np.repeat(
                texts["training"].to_numpy(zero_copy_only=False), lengths
            )
            yield pa.record_batch(
                {
                    **{
                        name: to_single_row_list(texts[name])
                        for name in ("rows", "doc_ids", "training")
                    },
                    "lengths": to_single_row_list(lengths),
                    "tokens": [pack([local_ids])],
                    "block": texts["rows"][:1],
                    "word": to_single_row_list(
                        pa.concat_arrays([local_vocab, pa.array([END_TOKEN])])
                    ),
                    "count": to_single_row_list(
                        np.bincount(
                            local_ids[training_mask], minlength=len(local_vocab) + 1
                        )
                    ),
                }
            )


def _build_vocabulary(partial_counts: DataFrame) -> Vocabulary:
    counts = (
        partial_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    ordered = counts.orderBy(desc("count"), "word")
    ranked = stored(
        ordered.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    count_runs = ranked.groupBy("part", "count").agg(
        F.min("place").alias("first"),
        count("*").alias("size"),
        count_if(col("word") == END_TOKEN).alias("has_end"),
    )
    count_runs = count_runs.toArrow().sort_by("first")
    partition_ids, counts, first_positions, sizes, has_end = map(
        np.asarray, count_runs.columns
    )
    starts = UNKNOWN_ID + 1 + sizes_to_offsets(sizes)
    # Positions are consecutive within a partition, so one offset per partition gives dense ids.
    offsets = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    offsets[partition_ids] = starts[:-1] - first_positions
    ids = ranked.select("word", (col("place") + lit(offsets)[col("part")]).alias("id"))
    # The end token is the empty string, so it sorts first among words with the same count.
    end_id = int(starts[:-1] @ has_end)
    return Vocabulary(
        ids,
        WordFrequencies(np.append(UNKNOWN_ID, starts), np.append(0, counts), end_id),
    )


def _remap_to_global_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(iter_rows([batch.select(["tokens"])])):
            [local_ids] = unpack(block["tokens"])
            global_ids = np.full(local_ids.max() + 1, UNKNOWN_ID)
            if batch["slots"][i].is_valid:
                global_ids[batch["slots"][i].values.to_numpy()] = batch["ids"][
                    i
                ].values.to_numpy()
            metadata = batch.slice(i, 1).select(
                ["rows", "doc_ids", "training", "lengths"]
            )
            yield metadata.append_column("tokens", [pack([global_ids[local_ids]])])
