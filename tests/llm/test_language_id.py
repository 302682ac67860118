"""Tests for language identification: agreement with a reference model, and held-out accuracy."""

import math
import random
import re
import string
import zlib
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, stored_rows, table
from viewtide.llm import language_id, queries
from viewtide.llm.character_models import ALPHABET_SIZE

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark, sample_dir):
    return queries.train_language_identifier(
        queries.read_table(spark, sample_dir, "documents")
    )


def reference_cross_entropy(training_texts, text, order):
    def extract_ngrams(sample):
        padded = (
            " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", sample.lower())) + " "
        )
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts_by_order = {
        order: Counter(
            ngram for sample in training_texts for ngram in extract_ngrams(sample)
        )
    }
    for size in range(order - 1, 0, -1):
        counts_by_order[size] = Counter(
            ngram[1:] for ngram in counts_by_order[size + 1]
        )

    def kneser_ney_prob(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        counts = counts_by_order[len(ngram)]
        count_of_counts = Counter(counts.values())
        discount = (
            count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            if count_of_counts[1] and count_of_counts[2]
            else 0.5
        )
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return kneser_ney_prob(ngram[1:])
        discounted_count = max(counts[ngram] - discount, 0)
        return (
            discounted_count
            + discount * len(context_counts) * kneser_ney_prob(ngram[1:])
        ) / sum(context_counts)

    return -sum(
        math.log2(kneser_ney_prob(ngram)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference(spark, order):
    training_texts = [
        "The cat sat on the mat.",
        "That hat -- it's the cat's!",
        "Ünter den Linden",
    ]
    model = language_id.fit(
        table(spark, [("xx", text) for text in training_texts], LABELLED_SCHEMA), order
    )
    rows = list(enumerate(["  the MAT, the hat", "zebra 日本", "ü"]))
    expected = [
        (doc_id, reference_cross_entropy(training_texts, text, order))
        for doc_id, text in rows
    ]
    result_df = language_id.identify_languages(documents(spark, rows), model)
    assert_rows_equal(result_df.select("doc_id", "cross_entropy"), expected)


def test_classifies_and_keeps_held_out_documents(spark, sample_dir):
    true_labels = dict(stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)


def test_rejects_unknown_languages_and_texts_without_letters(
    spark, sample_dir, identifier
):
    lang, text = stored_rows(sample_dir, "documents", "lang", "text")[0]
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=500))
    known_lang_rows = [(1, text), (1, text), (None, f"{text} " * 1000)]
    unknown_lang_rows = [(2, noise), (3, "совсем другой язык")]
    no_letter_rows = [(4, None), (5, ""), (6, "12 + 3 = 15 😀 \u0301")]
    docs = documents(spark, known_lang_rows + unknown_lang_rows + no_letter_rows)
    predictions = {
        row.doc_id: row
        for row in language_id.identify_languages(docs, identifier).collect()
    }
    assert predictions[1].lang_pred == predictions[None].lang_pred == lang
    assert {predictions[2].lang_pred, predictions[3].lang_pred} <= set(
        identifier.languages
    )
    assert {predictions[doc_id][1:] for doc_id, _ in no_letter_rows} == {
        ("und", 0.0, None, True)
    }
    assert_rows_equal(
        language_id.drop_rejected(docs, identifier), documents(spark, known_lang_rows)
    )


def test_breaks_ties_alphabetically(spark):
    labelled_df = table(
        spark,
        [("b", "same"), ("a", "same"), (None, "same"), ("c", None)],
        LABELLED_SCHEMA,
    )
    result_df = language_id.identify_languages(
        documents(spark, [(1, "same")]), language_id.fit(labelled_df)
    )
    assert collect_sorted_rows(result_df, "lang_pred", "score", "rejected") == [
        ("a", 0.5, False)
    ]


@pytest.mark.parametrize("bound", [{"sample_rows": 3}, {"sample_bytes": 25}])
def test_limits_training_sample_per_language(spark, bound):
    rows = [("many", letter * 10) for letter in string.ascii_lowercase] + [("few", "z")]
    model = language_id.fit(table(spark, rows, LABELLED_SCHEMA), **bound)
    assert [len(levels[0].grams) for levels in model.models] == [1 + 1, 3 + 1]


def test_fit_raises_when_model_exceeds_max_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_NGRAMS", 10)
    with pytest.raises(ValueError, match="too large"):
        language_id.fit(table(spark, [("xx", string.ascii_lowercase)], LABELLED_SCHEMA))


def test_handles_empty_input(spark, identifier):
    empty_model = language_id.fit(table(spark, [], LABELLED_SCHEMA))
    result_df = language_id.identify_languages(
        documents(spark, [(1, "words")]), empty_model
    )
    assert collect_sorted_rows(result_df) == [(1, "und", 0.0, None, True)]
    assert (
        collect_sorted_rows(
            language_id.identify_languages(documents(spark, []), identifier)
        )
        == []
    )
