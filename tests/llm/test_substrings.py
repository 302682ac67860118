"""Test substring deduplication against a reference that counts every n-gram."""

import hashlib
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, stored_rows, with_edge_case_rows
from viewtide.llm import de_bruijn, queries
from viewtide.llm.staging import stored
from viewtide.llm.substrings import remove_repeats


def reference_remove_repeats(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def build_ngrams(words):
        return [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, words in tokenized_docs for ngram in build_ngrams(words)
    )
    results = []
    for doc_id, words in tokenized_docs:
        masked_words = list(words)
        for start, ngram in enumerate(build_ngrams(words)):
            if counts[ngram] > 1:
                masked_words[start : start + window] = [None] * window
        results.append(
            (
                doc_id,
                len(words),
                masked_words.count(None),
                b" ".join(filter(None, masked_words)).decode(),
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "key_bits"), [(35, 40), (5, 40), (5, 9), (35, 12), (1, 40)]
)
def test_result_is_exact_despite_hash_collisions(spark, window, key_bits):
    passage = generate_text(0, 80).split()
    texts = [generate_text(seed, 150, 8) for seed in range(20)]
    texts += [
        f"{generate_text(n, 30)}\n{' '.join(passage[n:n + 33 + n % 7])} {generate_text(-n, n)}"
        for n in range(30)
    ]
    texts += [
        "la " * 300,
        "tick Tock " * 100 + "end",
        f"{generate_text(70, 40)} x {generate_text(70, 40)}",
    ]
    rows = with_edge_case_rows(texts)
    cleaned_df = remove_repeats(documents(spark, rows), window, key_bits).drop(
        "kept_spans"
    )
    assert_rows_equal(cleaned_df, reference_remove_repeats(rows, window))


@pytest.mark.parametrize("key_bits", [40, 9])
def test_passage_shared_by_all_partitions_is_matched_in_batches(
    spark, monkeypatch, key_bits
):
    monkeypatch.setattr(de_bruijn, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(de_bruijn, "EDGES_AT_ONCE", 1)
    shared_passage = generate_text(0, 60)
    texts = [
        f"{generate_text(n, 40)} {shared_passage} x{n} {generate_text(100 + n // 2, 36)}"
        for n in range(1, 60)
    ]
    rows = with_edge_case_rows(texts)
    cleaned_df = remove_repeats(
        documents(spark, rows).repartition(12), key_bits=key_bits
    )
    assert_rows_equal(cleaned_df.drop("kept_spans"), reference_remove_repeats(rows, 35))


def test_removes_repeats_from_very_long_text(spark):
    words = generate_text(1, 1_100_000).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[900_000:900_035])),
        (3, " ".join(words[:34])),
    ]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows)), "doc_id", "n_removed", "kept_spans"
    ) == [
        (1, 35, [{"start": 0, "end": 900_000}, {"start": 900_035, "end": 1_100_000}]),
        (2, 35, []),
        (3, 0, [{"start": 0, "end": 34}]),
    ]


def test_paths_end_at_branch_nodes(spark):
    rows = [(0, "a b c d e f g h"), (1, "x a b c d e f y"), (2, "d e f g h")]
    texts_df = stored(
        documents(spark, rows)
        .selectExpr("doc_id AS row", "text")
        .sort("row")
        .coalesce(1)
    )
    occurrences_df = de_bruijn.split_walks_into_paths(
        stored(de_bruijn.build_walks(texts_df, 2))
    )
    assert collect_sorted_rows(
        occurrences_df, "home_start", "edges", "row", "start"
    ) == [
        (0, 3, 0, 0),
        (0, 3, 1, 1),
        (3, 2, 0, 3),
        (3, 2, 1, 4),
        (3, 2, 2, 0),
        (5, 2, 0, 5),
        (5, 2, 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    cleaned_rows = reference_remove_repeats(
        stored_rows(sample_dir, "documents", "doc_id", "text"), 35
    )
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in cleaned_rows
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
