"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import expr, size

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, stored_rows, table, with_edge_case_rows
from viewtide.llm import queries
from viewtide.llm.secret_scans import (
    COMPLEMENTARY_ROLES,
    SECRET_RULES,
    redact_secrets,
    scan_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
ACCESS = "AKIA" + "MADEUP" * 3
KEY = "Made/Up+1" * 4 + "Keys"
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "=",
    " : ",
    '"',
    "0123abcd",
    "0123abc",
    "AKIA",
    "XYZ1234",
    f" {ACCESS} ",
    f" {KEY} ",
    "user=bob",
    "https://db.example:5432",
    "\n\n",
    "\n",
    " ",
    "😀",
    "~" * 60,
    " 192.0.2.7:22",
    " bob@mail.example.",
]


def reference_strong_spans(text):
    return [
        (match.start(), rule_index, match.end())
        for rule_index, (_, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def reference_spans(text, max_distance):
    weak_spans = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(SECRET_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if not rule.strong
    ]

    def is_confirmed_by(span, other):
        between = text[min(span[0], other[0]) : max(span[0], other[0])]
        return (
            SECRET_RULES[other[1]].role
            in COMPLEMENTARY_ROLES[SECRET_RULES[span[1]].role]
            and 0 <= max(other[0] - span[2], span[0] - other[2]) <= max_distance
            and not re.search(r"\n[ \t\r]*\n", between)
        )

    strong_spans = reference_strong_spans(text)
    return strong_spans + [
        span
        for span in weak_spans
        if any(is_confirmed_by(span, other) for other in strong_spans + weak_spans)
    ]


def format_spans(spans):
    return ",".join(
        f"{SECRET_RULES[rule_index].name}:{start}:{end}"
        for start, rule_index, end in sorted(spans)
    )


@pytest.mark.parametrize("reach", [200, 7])
def test_spans_match_reference_on_edge_case_texts(spark, reach):
    rng = random.Random(reach)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 120))) for _ in range(400)]
    rows = with_edge_case_rows([*texts, "é" * 2_000_000 + "f" * 100_000])
    format_expr = (
        "array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    actual_df = scan_secrets(documents(spark, rows), reach).select(
        "doc_id", expr(format_expr)
    )
    expected = [
        (doc_id, format_spans(reference_spans(text or "", reach)))
        for doc_id, text in rows
    ]
    assert all(
        any(rule.name in spans for _, spans in expected) for rule in SECRET_RULES
    )
    assert_rows_equal(actual_df, expected)


def test_weak_match_requires_nearby_complementary_match(spark):
    texts = [
        KEY,
        f"{KEY} {KEY}",
        f"{ACCESS}{' ' * 200}{KEY}",
        f"{ACCESS}{' ' * 201}{KEY}",
        f"{ACCESS}\n\n{KEY}",
        "user=bob at https://db.example",
        "user=bob password=hunter2 at https://db.example",
        "bob@mail.example on 192.0.2.7",
        "bob@mail.example passwd: hunter2 on 192.0.2.7",
    ]
    kinds_df = scan_secrets(documents(spark, enumerate(texts))).select(
        "doc_id", "spans.kind"
    )
    assert [row[1] for row in collect_sorted_rows(kinds_df)] == [
        [],
        [],
        ["access", "bare_key"],
        ["access"],
        ["access"],
        [],
        ["account", "short_secret", "endpoint"],
        [],
        ["email", "short_secret", "endpoint"],
    ]


def test_redaction_replaces_only_matched_spans(spark):
    cases = [
        (f"😀 token='{'ab12' * 5}xyz' and {ACCESS}", "😀 [REDACTED]' and [REDACTED]"),
        (f"{ACCESS} {KEY}.", "[REDACTED] [REDACTED]."),
        (KEY, KEY),
        ("", ""),
        (None, None),
    ]
    input_df, expected_df = (
        documents(spark, enumerate(texts)) for texts in zip(*cases)
    )
    assert_rows_equal(redact_secrets(input_df), expected_df)


def test_length_column_is_updated_only_for_redacted_texts(spark):
    docs_df = table(
        spark, [(ACCESS, 22), ("clean", None), (None, 3)], "text string, size long"
    )
    redacted_df = redact_secrets(docs_df, length_column="size")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(redacted_df, "text", "size") == [
        (None, 3),
        ("[REDACTED]", 10),
        ("clean", None),
    ]


def test_scan_handles_text_with_many_credentials(spark):
    docs_df = documents(spark, [(1, "user=bob password=hunter2\n" * 20_000)])
    assert collect_sorted_rows(scan_secrets(docs_df).select(size("spans"))) == [
        (40_000,)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    assert redact_secrets(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        strong_spans = reference_strong_spans(text)
        counts = (
            sum(span[1] == rule_index for span in strong_spans)
            for rule_index in range(3)
        )
        digest = hashlib.sha256(format_spans(strong_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans(reference_spans(text, 200)))
        )
    assert_rows_equal(queries.secret_spans(spark, sample_dir), expected)
