"""Token counting with a finite-state transducer and a parallel prefix scan over text chunks.

Texts are split into short chunks, which run through the transducer in one vectorized batch. Each
chunk yields a map from its entry state to its exit state and emitted token count. Composing these
maps is associative, so a prefix scan gives the cumulative count at the end of every chunk.
The job is a single scan without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from viewtide.llm.texts import Kernel, to_code_points, apply_text_kernel, sanitize_text
from viewtide.llm.token_transducer import (
    END,
    START_STATE,
    TokenizerRules,
    Transducer,
    read_tokenizer_rules,
)

CHUNK_SIZE = 128
LOOKBACK_LENGTH = 24
# To bound memory use, a task resets its transducer once it exceeds this many cached transitions.
MAX_TRANSITIONS = 500_000


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of each ``text``.

    Counts match the ``tokenizers`` library for a byte-level BPE file: no special tokens are added,
    and a special token inside a text counts as one token. Each input row produces one output row,
    including duplicates and null ids. A null or empty text has no tokens. Other columns are
    ignored. Texts are never truncated, and empty input produces no rows.
    """
    rules = read_tokenizer_rules(tokenizer_path)
    text = sanitize_text()
    counts = apply_text_kernel(text, "n_tokens long", lambda: _make_count_kernel(rules))
    return docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        counts["n_tokens"].alias("n_tokens"),
    )


def count_batch(transducer: Transducer, texts: list[str]) -> np.ndarray:
    """Count the tokens in each text. ``END`` pads its last chunk and resets the transducer state."""
    chunk_counts = [len(text) // CHUNK_SIZE + 1 for text in texts]
    padded = "".join(
        text.ljust(n_chunks * CHUNK_SIZE, END)
        for text, n_chunks in zip(texts, chunk_counts)
    )
    cumulative_counts = _prefix_scan(
        *_build_state_maps(transducer, to_code_points(padded).reshape(-1, CHUNK_SIZE))
    )
    return np.diff(cumulative_counts[np.cumsum(chunk_counts) - 1], prepend=0)


def _make_count_kernel(rules: TokenizerRules) -> Kernel:
    transducer = Transducer(rules)

    def count_kernel(texts: pa.Array) -> list[np.ndarray]:
        nonlocal transducer
        if len(transducer.transitions) > MAX_TRANSITIONS:
            transducer = Transducer(rules)
        return [count_batch(transducer, texts.to_pylist())]

    return count_kernel


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build each chunk's state map, covering every exit state of the previous chunk's map.

    Returns ``(next_indices, counts)``. From its entry state r, chunk c emits ``counts[r, c]`` tokens
    and leads to entry state ``next_indices[r, c]`` of the next chunk. Entry state 0 is predicted
    from the characters just before the chunk. Missing states are added until the maps are closed.
    Each is added to all chunks with the same prediction, so a long repetitive text needs only a
    few passes.
    """
    predicted_states = np.full(len(chunks), START_STATE)
    predicted_states[1:] = transducer.run(
        predicted_states[1:], chunks[:-1, -LOOKBACK_LENGTH:]
    )[0]
    group_ids = np.unique(predicted_states, return_inverse=True)[1]
    entry_states, exit_states, counts = (
        row[None]
        for row in (predicted_states, *transducer.run(predicted_states, chunks))
    )
    while True:
        matches = exit_states[:, None] == np.roll(entry_states, -1, axis=1)
        rows, columns = np.nonzero(~matches.any(axis=1)[:, :-1])
        if not len(rows):
            return matches.argmax(axis=1), counts
        missing_states = np.full(len(chunks), -1)
        missing_states[group_ids[columns + 1]] = exit_states[rows, columns]
        chunk_ids = np.flatnonzero(missing_states[group_ids] >= 0)
        entry_states, exit_states, counts = (
            np.vstack([matrix, matrix[0]])
            for matrix in (entry_states, exit_states, counts)
        )
        entry_states[-1, chunk_ids] = missing_states[group_ids[chunk_ids]]
        exit_states[-1, chunk_ids], counts[-1, chunk_ids] = transducer.run(
            entry_states[-1, chunk_ids], chunks[chunk_ids]
        )


def _prefix_scan(next_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the cumulative token count at the end of each chunk by recursive doubling."""
    stride = 1
    while stride < next_indices.shape[1]:
        intermediate = next_indices[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], intermediate, 0
        )
        next_indices[:, stride:] = np.take_along_axis(
            next_indices[:, stride:], intermediate, 0
        )
        stride *= 2
    return counts[0]
