"""Helpers for processing whole texts in size-bounded Arrow batches and splitting them into words."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.arrays import slice_by_size, sizes_to_offsets

BATCH_BYTES = 2 << 20
SPACE = ord(" ")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Kernel = Callable[[pa.Array], Sequence]


class WordBatch(NamedTuple):
    """The words of a batch of texts, each followed by one space.

    Word i is ``data[starts[i]:starts[i + 1] - 1]``; text j has words ``bounds[j]:bounds[j + 1]``.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    def spaced(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, including their trailing spaces."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts) - 1, buffers)


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def apply_text_kernel(
    text: Column, schema: str, kernel_factory: Callable[[], Kernel]
) -> Column:
    """Apply a batch kernel to a non-null text column as an Arrow UDF, returning a struct column.

    Each task calls ``kernel_factory`` once. The kernel it returns maps a batch of texts to one
    array per field of ``schema``.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def text_kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for batch_slice in slice_texts_by_bytes(texts):
                yield pa.record_batch(
                    list(kernel(texts[batch_slice])), schema=arrow_schema
                ).to_struct_array()

    return text_kernel_udf(text)


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` totalling at most ``max_bytes``. A larger text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def build_translation_table(
    word_pattern: str = WORD_PATTERN, lower: bool = False
) -> bytes:
    """Build a translation table that maps every byte not matching ``word_pattern`` to a space."""
    table = bytes(
        code if re.match(word_pattern, chr(code)) else SPACE for code in range(256)
    )
    return table.lower() if lower else table


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Split ``texts`` into words after applying a table from ``build_translation_table``."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    translated = np.frombuffer(
        b" ".join([*encoded, b""]).translate(translation_table), np.uint8
    )
    in_word = translated != SPACE
    is_word_end = np.zeros_like(in_word)
    is_word_end[1:] = in_word[:-1] & ~in_word[1:]
    data = translated[in_word | is_word_end]
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return WordBatch(
        data.tobytes(),
        starts,
        np.searchsorted(np.flatnonzero(is_word_end), text_starts),
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
