"""Character-level interpolated Kneser-Ney language models, stored in sorted hash arrays.

Text is normalized by lowercasing it and collapsing each run of non-letters into a single space.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from viewtide.llm.arrays import lookup_sorted, hash64, sizes_to_offsets
from viewtide.llm.texts import SPACE, to_code_points

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16


class Level(NamedTuple):
    """Parameters for one n-gram order.

    P(c | context) = share(context, c) + leftover(context) * P(c | context[1:]), where ``shares``
    holds the discounted probabilities and ``leftovers`` holds the backoff weights.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "Level":
        """Build a level from distinct n-grams, given as rows of code points, and their counts."""
        n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        contexts, context_idx = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_idx, counts)
        keys = _hash_ngrams(ngrams)
        order = np.argsort(keys)
        discounted_probs = (counts - discount) / totals[context_idx]
        return cls(
            keys[order],
            discounted_probs[order],
            contexts,
            discount * np.bincount(context_idx) / totals,
        )


class NgramExtractor:
    """Normalizes texts and extracts their character n-grams."""

    def __init__(self, order: int) -> None:
        self.order = order
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        word_chars = "".join(regex.findall(r"[\p{L}\p{M}]+", all_chars))
        self.folded = np.full(len(all_chars), SPACE, np.uint32)
        self.folded[to_code_points(word_chars)] = to_code_points(
            "".join(char.lower()[0] for char in word_chars)
        )
        self.is_letter = np.zeros(len(all_chars), bool)
        self.is_letter[
            to_code_points("".join(regex.findall(r"\p{L}+", word_chars)))
        ] = True

    def read(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, the n-gram id ending at each character, and text offsets.

        Each text is left-padded with spaces and ends with one space. A text with no letters is
        treated as empty.
        """
        padding = self.order - 1
        starts = sizes_to_offsets([padding + len(text) + 1 for text in texts])[:-1]
        normalized = self.folded[
            to_code_points("".join(" " * padding + text + " " for text in texts))
        ]
        is_scored = normalized != SPACE
        is_scored[1:] |= is_scored[:-1].copy()
        has_letters = np.logical_or.reduceat(self.is_letter[normalized], starts)
        is_scored &= np.repeat(has_letters, np.diff(starts, append=len(normalized)))
        keep_mask = is_scored.copy()
        keep_mask[starts[:, None] + np.arange(padding)] = True
        stream = np.append(normalized[keep_mask], np.uint32(SPACE))
        windows = np.lib.stride_tricks.sliding_window_view(stream, self.order)
        window_starts = np.flatnonzero(is_scored[keep_mask]) - padding
        encoded = pa.array(_hash_ngrams(windows)[window_starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), int)
        ngram_starts[ngram_ids] = window_starts
        return (
            windows[ngram_starts],
            ngram_ids,
            sizes_to_offsets(np.add.reduceat(is_scored, starts, dtype=int)),
        )


def compute_cross_entropies(
    extractor: NgramExtractor, models: Sequence[Sequence[Level]], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its normalized length."""
    ngrams, ngram_ids, offsets = extractor.read(texts)
    lengths = np.diff(offsets)
    bits = np.zeros((len(texts), len(models)))
    for model_idx, levels in enumerate(models):
        surprisal = -np.log2(compute_ngram_probabilities(levels, ngrams))
        bits[lengths > 0, model_idx] = np.add.reduceat(
            surprisal[ngram_ids], offsets[:-1][lengths > 0]
        )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def compute_ngram_probabilities(
    levels: Sequence[Level], ngrams: np.ndarray
) -> np.ndarray:
    """Return P(last character | context) for each n-gram. ``levels`` must be lowest order first."""
    probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
    for order, level in enumerate(levels, 1):
        context_idx = lookup_sorted(level.contexts, _hash_ngrams(ngrams[:, -order:-1]))
        matched = np.flatnonzero(context_idx >= 0)
        ngram_idx = lookup_sorted(level.grams, _hash_ngrams(ngrams[matched, -order:]))
        discounted_probs = np.where(ngram_idx >= 0, level.shares[ngram_idx], 0)
        probs[matched] = (
            discounted_probs + level.leftovers[context_idx[matched]] * probs[matched]
        )
    return probs


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row. Three code points fit in 64 bits, so mix only between groups of three."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for position, column in enumerate(ngrams.T):
        if position and position % 3 == 0:
            hashes = hash64(hashes)
        hashes ^= column.astype(np.uint64) << np.uint64(21 * (position % 3))
    return hashes
