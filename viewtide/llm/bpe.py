"""Byte-level BPE as recursive SQL, run by an in-process DuckDB inside each Spark partition.

A word is represented as one row per token. Each row covers the bytes ``start`` to ``stop`` and
stores the ``following`` token, so a single join with the merge table ranks all adjacent pairs.
Each task deduplicates its words and caches their encodings. No shuffle is required.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data
loaders read; ``unpack_token_ids`` converts them to an array column.
"""

import base64
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from viewtide.llm.arrays import slice_by_size, expand_runs, lists, sizes_to_offsets
from viewtide.llm.pieces import character_kinds, pretokenize
from viewtide.llm.texts import apply_text_kernel, sanitize_text

ID_TYPE = np.dtype("<u4")
LONG_WORD_BYTES = 256
ROWS_PER_QUERY = 1 << 18
MAX_CACHED_WORDS = 400_000

# Each iteration merges the leftmost lowest-ranked pair in every word. The pair's left row is
# dropped, its right row becomes the merged token, and the preceding row's `following` is updated.
MERGE_WORDS_SQL = """
WITH RECURSIVE parts(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS pair
            FROM parts JOIN merges USING (token, following)
            GROUP BY word
        ), best AS (
            SELECT word, (pair >> 32)::INT AS rank,
                   (pair >> 16 & 65535)::INT AS head, (pair & 65535)::INT AS seam
            FROM lowest
        )
        SELECT word, if(start = seam, head, start), stop, if(start = seam, rank, token),
               if(stop = head, rank, following), rank IS NULL
        FROM parts LEFT JOIN best USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM head
    )
)
SELECT word, token FROM parts WHERE settled ORDER BY word, start
"""

# Merging one pair per iteration takes quadratic time on long words. A merged token only forms
# higher-ranked pairs, so the next iterations would merge the same pair's remaining occurrences from
# left to right (every second one where they overlap). This query applies those merges at once.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE parts(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, rank, start AS head, stop AS seam
            FROM parts JOIN merges USING (token, following)
        ), lowest AS (
            SELECT word, min(rank) AS rank FROM pairs GROUP BY word
        ), runs AS (
            SELECT *, head - (seam - head) * row_number() OVER (PARTITION BY word ORDER BY head) run
            FROM pairs JOIN lowest USING (word, rank)
        ), best AS (
            SELECT word, head, seam FROM runs
            QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY head) % 2 = 1
        )
        SELECT p.word, coalesce(own.head, start), stop, if(own.head IS NULL, token, rank),
               if(ahead.head IS NULL, following, rank), rank IS NULL
        FROM parts p
        LEFT JOIN lowest ON lowest.word = p.word
        LEFT JOIN best own ON own.word = p.word AND own.seam = start
        LEFT JOIN best ahead ON ahead.word = p.word AND ahead.head = stop
        ANTI JOIN best gone ON gone.word = p.word AND gone.head = start
        WHERE NOT settled
    )
)
SELECT word, token FROM parts WHERE settled ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)), count(digits) = count(*)
FROM ids LEFT JOIN spellings USING (token)
GROUP BY text
"""


class Vocabulary(NamedTuple):
    """Token ranks, which are also the token ids, as a dictionary and as SQL lookup tables."""

    ranks: dict[bytes, int]
    merges: pa.Table
    spellings: pa.Table
    character_kinds: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` rank file. Ranks must follow the merge order from training."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    columns = np.array(merges, np.int32).reshape(-1, 3).T
    ids = pa.array(ranks.values(), pa.int32())
    return Vocabulary(
        ranks,
        pa.table(list(columns), names=["token", "following", "rank"]),
        pa.table({"token": ids, "digits": [token.hex() for token in ranks]}),
        character_kinds(),
    )


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each ``text`` without special tokens, returning ``doc_id`` and packed ``ids``.

    Each match of the split pattern is encoded independently. Returns one row per input row,
    including duplicates and rows with a null ``doc_id``. Null or empty text produces no tokens.
    Other columns are ignored. Text is never truncated, and empty input returns no rows.
    """
    vocabulary = read_vocabulary(ranks_path)
    encoded = apply_text_kernel(
        sanitize_text(), "ids binary", lambda: BpeCodec(vocabulary).encode
    )
    return docs.select("doc_id", encoded["ids"].alias("ids"))


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's packed ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null ``ids`` are treated as empty. ``decoded`` is null if any id is out of vocabulary.
    """
    vocabulary = read_vocabulary(ranks_path)
    ids = coalesce("ids", lit(b""))
    decoded = apply_text_kernel(
        ids, "decoded binary", lambda: BpeCodec(vocabulary).decode
    )
    return encoded_df.select("doc_id", decoded["decoded"].alias("decoded"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and then decode in a single task, returning ``doc_id``, ``ids`` and ``decoded``."""
    vocabulary = read_vocabulary(ranks_path)
    schema = "ids binary, decoded binary"
    result = apply_text_kernel(
        sanitize_text(), schema, lambda: BpeCodec(vocabulary).round_trip
    )
    return docs.select("doc_id", result.alias("coded")).select("doc_id", "coded.*")


def unpack_token_ids(ids: Column) -> Column:
    """Convert packed token ids to an array of integers."""
    big_endian = regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = regexp_extract_all(big_endian, lit(".{8}"), 0)
    return transform(hex_ids, lambda hex_id: conv(hex_id, 16, 10).cast("long"))


class BpeCodec:
    """Per-task BPE encoder and decoder, with a DuckDB connection and a cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ranks = vocabulary.ranks
        self.kinds = vocabulary.character_kinds
        self.byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.known: dict[bytes, bytes] = {}
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(vocabulary.merges).create("merges")
        self.database.from_arrow(vocabulary.spellings).create("spellings")

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        pretokens, offsets = pretokenize(texts.to_pylist(), self.kinds)
        pretokens = pretokens.dictionary_encode()
        words = pretokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        short_words = []
        long_words = []
        for word in set(words).difference(self.known):
            if word in self.ranks:
                self.known[word] = self.ranks[word].to_bytes(ID_TYPE.itemsize, "little")
            else:
                (short_words if len(word) < LONG_WORD_BYTES else long_words).append(
                    word
                )
        for query, uncached_words in (MERGE_WORDS_SQL, short_words), (
            MERGE_LONG_WORDS_SQL,
            long_words,
        ):
            sizes = np.fromiter(map(len, uncached_words), np.int64)
            for chunk in slice_by_size(sizes, ROWS_PER_QUERY):
                self._merge(query, uncached_words[chunk], sizes[chunk])
        ids = pa.array([self.known[word] for word in words], pa.binary()).take(
            pretokens.indices
        )
        return [pc.binary_join(lists(offsets, ids), b"")]

    def decode(self, packed_ids: pa.Array) -> list[pa.Array]:
        rows = packed_ids.to_pylist()
        row_indices, positions = expand_runs(
            np.array([len(np.frombuffer(row, ID_TYPE)) for row in rows])
        )
        ids = pa.table(
            {
                "text": row_indices.astype(np.int32),
                "place": positions.astype(np.int32),
                "token": np.frombuffer(b"".join(rows), ID_TYPE).astype(np.int32),
            }
        )
        row_chunks = [[] for _ in rows]
        for start in range(0, len(ids), ROWS_PER_QUERY):
            self.database.register("ids", ids.slice(start, ROWS_PER_QUERY))
            for row_idx, data, is_valid in self.database.execute(
                DECODE_TOKENS_SQL
            ).fetchall():
                row_chunks[row_idx].append(data if is_valid else None)
        return [
            pa.array(
                [None if None in chunks else b"".join(chunks) for chunks in row_chunks],
                pa.binary(),
            )
        ]

    def round_trip(self, texts: pa.Array) -> list[pa.Array]:
        [ids] = self.encode(texts)
        return [ids, *self.decode(ids)]

    def _merge(self, query: str, words: list[bytes], sizes: np.ndarray) -> None:
        tokens = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[sizes_to_offsets(sizes)[1:] - 1] = -1
        word_indices, positions = (
            column.astype(np.int32) for column in expand_runs(sizes)
        )
        byte_tokens = {
            "word": word_indices,
            "start": positions,
            "token": tokens,
            "following": next_tokens,
        }
        self.database.register("letters", pa.table(byte_tokens))
        merged = self.database.execute(query).fetchnumpy()
        packed_ids = merged["token"].astype(ID_TYPE).tobytes()
        offsets = sizes_to_offsets(np.bincount(merged["word"])) * ID_TYPE.itemsize
        for word, (start, end) in zip(words, pairwise(offsets.tolist())):
            self.known[word] = packed_ids[start:end]
