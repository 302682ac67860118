"""End-to-end corpus pipeline tests on the sample corpus, with a case injected for each stage."""

import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from viewtide.llm.queries import read_table
from viewtide.llm.staging import stored

# Not a real credential.
FAKE_SECRET = "token = 'made-up-for-this-test'"


def write_inputs(input_dir, docs: pa.Table, sample_dir: str) -> str:
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, input_dir / "documents.parquet")
    shutil.copy(f"{sample_dir}/benchmark.parquet", input_dir)
    return str(input_dir)


@pytest.fixture
def planted_dir(tmp_path, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    words = [word for word in docs["text"][0].as_py().split() if word.isalpha()]
    clean, leak_prefix, secret_prefix = (
        " ".join(words[start::3]) for start in range(3)
    )
    texts = [
        clean,
        clean.replace(" ", "\n"),
        f"{leak_prefix} {benchmark_text}",
        f"{secret_prefix} {FAKE_SECRET}",
    ]
    texts += ["совсем другой язык", "", None]
    rows = [{"doc_id": 10**6 + n, "text": text} for n, text in enumerate(texts)]
    injected_docs = pa.Table.from_pylist([*rows, rows[0], {}], docs.schema)
    return write_inputs(tmp_path, pa.concat_tables([docs, injected_docs]), sample_dir)


def test_each_stage_handles_injected_documents(spark, planted_dir):
    docs_df = read_table(spark, planted_dir, "documents")
    injected_by_stage = []
    input_dtypes = docs_df.dtypes
    input_count = docs_df.count()
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, planted_dir))
        injected_by_stage.append(
            docs_df.filter("doc_id >= 1000000").sort("doc_id").collect()
        )
    assert [[row.doc_id - 10**6 for row in rows] for rows in injected_by_stage] == [
        [0, 0, 1, 2, 3],
        [0, 2, 3],
        [0, 3],
        [0, 3],
        [0, 3],
    ]
    clean, redacted = injected_by_stage[3]
    assert clean.text == injected_by_stage[0][0].text
    assert redacted.text.endswith(" [REDACTED]'") and redacted.n_chars == len(
        redacted.text
    )
    assert (
        injected_by_stage[4][1].decoded_sha256
        == hashlib.sha256(redacted.text.encode()).hexdigest()
    )
    assert docs_df.count() > 0.8 * input_count


def test_empty_corpus_returns_no_rows(spark, tmp_path, sample_dir):
    input_dir = write_inputs(
        tmp_path, pq.read_table(f"{sample_dir}/documents.parquet")[:0], sample_dir
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
