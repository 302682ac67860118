"""Task-local operations on a single shard of a Katz backoff model.

An n-gram is a table row of word ids: the context words, most recent first, followed by the
predicted word. Shards are keyed by the previous word, which an n-gram shares with the lower-order
n-grams it backs off to, so counts, weights and the entire backoff recursion are local to a shard.
A previous word that is too frequent for one shard is split across shards by the predicted word.
Only the sums over its contexts then span shards, and those are aggregated by Spark.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from viewtide.llm.arrays import (
    Table,
    changes,
    expand_runs,
    lookup_prefixes,
    spread,
    take,
    count_distinct_rows,
)
from viewtide.llm.parcels import pack, unpack
from viewtide.llm.word_ids import UNKNOWN_ID, WordFrequencies

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def count_of_counts(
    counts: np.ndarray, multiplicities: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of n-grams that occur 0, 1, ... ``MAX_DISCOUNTED_COUNT`` + 1 times."""
    return np.bincount(
        np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
        multiplicities,
        MAX_DISCOUNTED_COUNT + 3,
    )[:-1].astype(int)


def good_turing_discounts(histogram: np.ndarray) -> np.ndarray:
    """Compute Katz discount ratios from a ``count_of_counts`` histogram, using 1 where invalid."""
    count = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    ratios = np.ones(MAX_DISCOUNTED_COUNT + 2)
    with np.errstate(all="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * histogram[-1] / histogram[1]
        ratios[count] = (
            (count + 1) * histogram[2:] / (count * histogram[1:-1]) - correction
        ) / (1 - correction)
    return np.where((ratios > 0) & (ratios <= 1), ratios, 1)


class ShardLayout(NamedTuple):
    """Partitioning of n-grams of a given ``order`` into shards of about ``capacity`` tokens."""

    order: int
    capacity: int
    frequencies: WordFrequencies

    @property
    def shards(self) -> int:
        return self.frequencies.tokens // self.capacity + 1

    @property
    def last_split(self) -> int:
        """The highest split word id. Ids from 1 to this one are too frequent for a single shard."""
        starts, counts, _ = self.frequencies
        return int(starts[1:][counts > self.capacity].max(initial=1)) - 1

    def is_split(self, prev_word: np.ndarray) -> np.ndarray:
        return (prev_word != UNKNOWN_ID) & (prev_word <= self.last_split)

    def shard_of(self, ngrams: Table) -> np.ndarray:
        prev_word = ngrams[0]
        word = ngrams[-1]
        num_shards = self.shards
        shard_ids = spread(prev_word, num_shards)
        split_idx = np.flatnonzero(self.is_split(prev_word))
        num_splits = (
            self.frequencies.of(np.arange(self.last_split + 1)) // self.capacity + 1
        )
        shard_ids[split_idx] = (
            shard_ids[split_idx]
            + spread(word[split_idx], num_splits[prev_word[split_idx]])
        ) % num_shards
        # No shard stores contexts that end in an unknown word, so these can go to any shard.
        unknown_idx = np.flatnonzero(prev_word == UNKNOWN_ID)
        shard_ids[unknown_idx] = unknown_idx % num_shards
        return shard_ids

    def ngrams(self, block: dict) -> Table:
        """Return the n-gram ending at each token of a block, left-padding texts with end tokens."""
        [tokens], positions = unpack(block["tokens"]), expand_runs(block["lengths"])[1]
        end_id = self.frequencies.end
        lags = range(1, self.order)
        return [
            *(np.where(positions < lag, end_id, np.roll(tokens, lag)) for lag in lags),
            tokens,
        ]


def derive_ngram_counts(highest_order_counts: Table) -> list[Table]:
    """Derive sorted n-gram count tables for each order from 2 up, given the highest-order one."""
    tables = [highest_order_counts]
    while len(tables[0]) > 3:
        *context, _, word, counts = tables[0]
        tables.insert(0, count_distinct_rows([*context, word], counts))
    return tables


class Shard:
    """A shard's n-grams and their discounted counts, both indexed by context length."""

    def __init__(
        self,
        layout: ShardLayout,
        discounts: np.ndarray,
        packed_tables: list[bytes],
        only_split: bool = False,
    ) -> None:
        self.layout, self.discounts = layout, discounts
        self.ngrams, self.counts, self.starts = {}, {}, {}
        for length, table in enumerate(map(unpack, packed_tables), 1):
            table = take(table, layout.is_split(table[0])) if only_split else table
            *self.ngrams[length], self.counts[length] = table
            self.starts[length] = np.flatnonzero(changes(self.ngrams[length][:-1]))
        counts = layout.frequencies.counts
        multiplicities = np.diff(layout.frequencies.starts)
        freed_mass = (counts - self.discounted(0, counts)) @ multiplicities
        self.unigram_total, self.unknown_share = compute_total_and_leftover_mass(
            layout.frequencies.tokens, freed_mass
        )

    @classmethod
    def empty(cls, layout: ShardLayout, discounts: np.ndarray) -> "Shard":
        """Create a shard with no training n-grams."""
        tables = ([np.zeros(0, np.int64)] * (n + 1) for n in range(2, layout.order + 1))
        return cls(layout, discounts, [pack(table) for table in tables])

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * self.discounts[length][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )

    def context_sums(
        self, length: int
    ) -> tuple[Table, np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts of the given length and three sums over the words seen after each.

        The sums are the raw counts, the count mass freed by discounting, and the discounted counts
        of the same words in the next shorter context.
        """
        *context, word = self.ngrams[length]
        counts = self.counts[length]
        starts = self.starts[length]
        if length == 1:
            lower_order_counts = self.layout.frequencies.of(word)
        else:
            ngram_idx = lookup_prefixes(self.ngrams[length - 1], [*context[:-1], word])[
                -1
            ]
            lower_order_counts = self.counts[length - 1][ngram_idx]
        freed_mass = counts - self.discounted(length, counts)
        terms = counts, freed_mass, self.discounted(length - 1, lower_order_counts)
        return take(context, starts), *(np.add.reduceat(term, starts) for term in terms)

    def weights(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield totals and backoff weights for each context length. Both are 1 for split contexts."""
        totals = np.array([self.unigram_total])
        for length in self.ngrams:
            contexts, count, freed_mass, covered_mass = self.context_sums(length)
            parent_idx = np.cumsum(changes(contexts[:-1])) - 1 if length > 1 else 0
            unseen_mass = 1 - covered_mass / totals[parent_idx]
            totals, leftover_mass = compute_total_and_leftover_mass(count, freed_mass)
            is_split = self.layout.is_split(contexts[0])
            yield np.where(is_split, 1, totals), np.where(
                is_split, 1, leftover_mass / unseen_mass
            )

    def log_probabilities(
        self, ngrams: Table, weights: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's log10 probability and the length of the context it matched.

        Implements the Katz recursion: a seen n-gram gets its discounted relative frequency, and an
        unseen one gets its context's backoff weight times its probability in the next shorter context.
        """
        *context, word = ngrams
        length = len(context)
        log_probs = np.empty(len(word))
        match_lengths = np.full(len(word), length)
        if not length:
            probs = (
                self.discounted(0, self.layout.frequencies.of(word))
                / self.unigram_total
            )
            return (
                np.log10(np.where(word == UNKNOWN_ID, self.unknown_share, probs)),
                match_lengths,
            )
        totals, backoffs = weights[length - 1]
        *_, context_idx, ngram_idx = lookup_prefixes(self.ngrams[length], ngrams)
        seen = ngram_idx >= 0
        counts = self.discounted(length, self.counts[length][ngram_idx[seen]])
        log_probs[seen] = np.log10(counts / totals[context_idx[seen]])
        backoff_ngrams = take([*context[:-1], word], ~seen)
        log_probs[~seen], match_lengths[~seen] = self.log_probabilities(
            backoff_ngrams, weights
        )
        # An unseen context has index -1, which selects the appended weight of 1.
        log_probs[~seen] += np.log10(np.append(backoffs, 1)[context_idx[~seen]])
        return log_probs, match_lengths


def compute_total_and_leftover_mass(count, freed_mass):
    """Return a context's total count and the probability mass left for unseen words.

    If discounting frees no mass, a pseudocount of 1 is reserved so that no text has zero probability.
    """
    pseudocount = freed_mass == 0
    return count + pseudocount, (freed_mass + pseudocount) / (count + pseudocount)
