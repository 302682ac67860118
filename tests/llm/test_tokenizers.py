"""Test token counts and BPE token IDs against Hugging Face tokenizers and tiktoken."""

import hashlib
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_text,
    stored_rows,
    table,
    with_edge_case_rows,
)
from viewtide.llm import bpe, queries, token_counts
from viewtide.llm.queries import resolve_tokenizer_path
from viewtide.llm.token_transducer import Transducer, read_tokenizer_rules

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    "'s",
    "'re",
    "'l",
    "'ll",
    "'",
    "'S",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "a",
    "s",
    "the",
    "1",
    "23",
    "!",
    "-" * 9,
    "<|endoftext|>",
    "<|end",
    "<",
    "é",
    "é",
    "日本",
    "😀",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=120).map(
        "".join
    ),
    min_size=1,
    max_size=8,
)


def make_long_texts() -> list[str]:
    rng = random.Random(1)
    code_points = [
        code for code in range(0, sys.maxunicode, 97) if not 0xD800 <= code < 0xE000
    ]
    return [
        "It's <|endoftext|> we'll  go\n\n",
        generate_text(1, 500_000),
        "x" + "a" * 100_000,
        "-" * 30_001,
        "ab" * 5000,
        " " * 3000 + "x",
        "".join(rng.choices("acgt", k=5000)),
        "".join(rng.choices("0123456789", k=600)),
        "a".join(map(chr, code_points)),
    ]


@pytest.fixture(scope="module")
def counter():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def transducer(counter):
    return Transducer(read_tokenizer_rules(counter[0]))


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def coders(request):
    vocabulary = bpe.read_vocabulary(resolve_tokenizer_path(request.param))
    return bpe.BpeCodec(vocabulary), make_reference_encoder(vocabulary)


def make_reference_encoder(vocabulary):
    ranks = vocabulary.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=150, deadline=None, database=None)
@given(texts=TEXTS)
def test_transducer_counts_match_reference(counter, transducer, texts):
    assert token_counts.count_batch(transducer, texts).tolist() == list(
        map(counter[1], texts)
    )


def test_token_counts_match_reference_on_edge_cases_and_long_texts(spark, counter):
    (path, reference_count), rows = counter, with_edge_case_rows(make_long_texts())
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(token_counts.count_tokens(documents(spark, rows), path), expected)
    assert token_counts.count_tokens(documents(spark, []), path).collect() == []


def test_sample_corpus_token_counts_match_reference(spark, sample_dir, counter):
    rows = stored_rows(sample_dir, "documents", "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), counter[1](text)) for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in expected_counts],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_rules(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=30, deadline=None, database=None)
@given(texts=TEXTS)
def test_codec_matches_reference_and_round_trips(coders, texts):
    codec, reference_encode = coders
    ids, decoded = codec.round_trip(pa.array(texts))
    assert [np.frombuffer(row, "<u4").tolist() for row in ids.to_pylist()] == [
        *map(reference_encode, texts)
    ]
    assert decoded.to_pylist() == [text.encode() for text in texts]


def test_long_word_merges_match_reference(coders):
    (codec, reference_encode), rng = coders, random.Random(2)
    words = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("aab", "=-*", "éие", "thein")
    ]
    [ids] = codec.encode(pa.array(words))
    assert [np.frombuffer(row, "<u4").tolist() for row in ids.to_pylist()] == [
        *map(reference_encode, words)
    ]


def test_edge_cases_and_long_texts_round_trip(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    rows = with_edge_case_rows(make_long_texts())
    reference_encode = make_reference_encoder(bpe.read_vocabulary(path))
    encoded_df = bpe.encode(documents(spark, rows), path)
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, np.array(reference_encode(text), "<u4").tobytes())
            for doc_id, text in rows
        ],
    )
    assert_rows_equal(
        bpe.decode(encoded_df, path),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )
    first_row = (
        encoded_df.filter("doc_id = 0").select(bpe.unpack_token_ids(col("ids"))).first()
    )
    assert first_row[0] == reference_encode(rows[0][1])
    assert bpe.round_trip(documents(spark, []), path).collect() == []


def test_unknown_ids_decode_to_null(spark):
    rows = [
        (1, np.array([64, 99_999], "<u4").tobytes()),
        (2, None),
        (3, bytes([64, 0, 0, 0])),
    ]
    encoded_df = table(spark, rows, "doc_id long, packed binary").withColumn(
        "ids", col("packed")
    )
    decoded_df = bpe.decode(encoded_df, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    assert collect_sorted_rows(decoded_df) == [(1, None), (2, b""), (3, b"a")]


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    reference_encode = make_reference_encoder(
        bpe.read_vocabulary(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(reference_encode(text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
