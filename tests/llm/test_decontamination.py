"""Tests for the Wu-Manber search against a brute-force sliding-window reference."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    stored_rows,
    table,
    with_edge_case_rows,
)
from viewtide.llm import queries
from viewtide.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = extract_words(text)
        positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    positions.update(range(start, start + size))
                    matched_ids.update(item_ids_by_ngram[ngram])
        results.append(
            (
                doc_id,
                len(words),
                sorted(positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "index_bytes"), [(10, 10**6), (4, 10**6), (4, 1200), (1, 10**6)]
)
def test_finds_all_matches(spark, window, index_bytes):
    items = [(n, generate_text(n, n, 6)) for n in range(3, 25)]
    items += [
        (2, "ÜNÏ"),
        (30, "Ünï"),
        (31, None),
        (32, "?!"),
        (None, "without an ID"),
        items[5],
    ]
    texts = [generate_text(seed, 300, 6) for seed in range(40, 60)] + [
        generate_text(7, 150_000, 6)
    ]
    texts += [f"x{n} {text.upper().replace(' ', ' - ')}" for n, text in items[10:15]]
    rows = with_edge_case_rows(texts)
    result_df = find_contamination(
        documents(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        window,
        index_bytes,
    )
    assert_rows_equal(result_df, reference_contamination(rows, items, window))


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark, [(1, "a b"), (2, "a b"), (3, "a b a b c"), (4, None)]
    ).coalesce(1)
    benchmark = table(spark, [(10, "b a"), (9, "B, C")], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(find_contamination(docs, benchmark))[2] == (
        3,
        5,
        [1, 2, 3, 4],
        ["10", "9"],
    )
    assert_rows_equal(drop_contaminated(docs, benchmark), docs.filter("doc_id != 3"))


def test_handles_empty_input(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(find_contamination(docs, benchmark.limit(0))) == [
        (1, 2, [], [])
    ]
    assert collect_sorted_rows(find_contamination(docs.limit(0), benchmark)) == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        rows, stored_rows(sample_dir, "benchmark", "item_id", "text"), 10
    )
    expected = []
    for doc_id, num_words, positions, item_ids in reference_rows:
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, num_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_dir), expected)
