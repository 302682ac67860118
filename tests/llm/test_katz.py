"""Tests for the Katz backoff model against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, stored_rows, with_edge_case_rows
from viewtide.llm import katz, queries, word_ids


def tokenize_text(text) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.times = defaultdict(Counter)
        for context, word_counts in self.after.items():
            self.times[len(context)].update(word_counts.values())
        self.weights = cache(self.weights)

    def events(self, text):
        padded = [b""] * (self.order - 1) + tokenize_text(text)
        positions = range(self.order - 1, len(padded))
        return [(tuple(padded[i - self.order + 1 : i]), padded[i]) for i in positions]

    def discounted(self, context, count):
        count_of_counts = self.times[len(context)]
        try:
            cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
            ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
                - cutoff_correction
            ) / (1 - cutoff_correction)
        except ZeroDivisionError:
            return count
        return count * ratio if count <= 5 and 0 < ratio <= 1 else count

    def weights(self, context):
        word_counts = self.after[context]
        leftover_count = sum(
            count - self.discounted(context, count) for count in word_counts.values()
        )
        total, leftover_count = (
            (word_counts.total(), leftover_count)
            if leftover_count
            else (word_counts.total() + 1, 1)
        )
        lower_order_mass = (
            sum(self.chance(context[1:], word) for word in word_counts)
            if context
            else 0
        )
        return total, leftover_count / total / (1 - lower_order_mass)

    def chance(self, context, word):
        if context and context not in self.after:
            return self.chance(context[1:], word)
        total, backoff = self.weights(context)
        if word in self.after[context]:
            return self.discounted(context, self.after[context][word]) / total
        return backoff * self.chance(context[1:], word) if context else backoff

    def figures(self, text):
        unigram_counts = self.after[()]
        words = tokenize_text(text)
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        return (
            len(words),
            sum(word in unigram_counts for word in words),
            sum(
                math.log10((unigram_counts[word] + 1) / smoothed_total)
                for word in words
            ),
            sum(math.log10(self.chance(*ngram)) for ngram in self.events(text)),
        )


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(2, 300), (3, 300), (4, 300), (3, 10**6)]
)
def test_scores_are_independent_of_frequent_word_sharding(spark, order, shard_tokens):
    texts = [generate_text(seed, 100) for seed in range(60)] + [
        "W0 w1 " * 2000,
        generate_text(99, 5000, 3000),
    ]
    rows = with_edge_case_rows(texts)
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id and doc_id % 7], order
    )
    corpus = word_ids.tokenize(documents(spark, rows), col("doc_id") % 7 != 0)
    model = katz.fit(corpus, order, shard_tokens)
    assert model.split_weights.isEmpty() == (shard_tokens > 300)
    assert_rows_equal(
        katz.score(model, corpus),
        [(doc_id, *reference.figures(text)) for doc_id, text in rows],
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [generate_text(seed, 100, 300) for seed in range(30)] + ["a b"] * 9, 3
    )
    for context in [
        (),
        (b"w0",),
        (b"w0", b"w1"),
        (b"", b""),
        (b"", b"a"),
        (b"new", b"w2"),
    ]:
        probs = [
            reference.chance(context, word)
            for word in [*reference.after[()], b"unknown"]
        ]
        assert min(probs) > 0 and sum(probs) == pytest.approx(1, abs=1e-12)


def test_fitted_model_scores_unseen_texts(spark):
    texts = [generate_text(seed, 80, 50) for seed in range(40)]
    model = katz.fit(
        word_ids.tokenize(documents(spark, enumerate(texts))), shard_tokens=40
    )
    unseen_rows = [
        (1, generate_text(77, 300, 200)),
        (2, "never seen " * 100_000),
        (3, None),
    ]
    corpus = word_ids.tokenize(
        documents(spark, unseen_rows), vocabulary=model.vocabulary
    )
    reference = ReferenceKatzModel(texts, 3)
    assert_rows_equal(
        katz.score(model, corpus),
        [(n, *reference.figures(text)) for n, text in unseen_rows],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, 3, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    corpus = word_ids.tokenize(documents(spark, rows), training=False)
    assert collect_sorted_rows(katz.score(katz.fit(corpus), corpus)) == expected


def test_sample_corpus_scores_match_reference(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    num_train_tokens = reference.after[()].total()
    stats_by_doc = {doc_id: reference.figures(text) for doc_id, text in rows}
    expected = [
        (n, held_out[n], *stats[:2], num_train_tokens, *stats[2:])
        for n, stats in stats_by_doc.items()
    ]
    assert_rows_equal(queries.language_model_scores(spark, sample_dir), expected)
