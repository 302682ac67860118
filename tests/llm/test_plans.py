"""Tests for the operators' execution plans: shuffles, Python UDF usage and skew handling."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text
from viewtide.llm import gray_index, katz, queries, secret_scans, word_ids


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [queries.token_counts, queries.bpe_round_trip, queries.benchmark_contamination],
)
def test_query_runs_in_single_pass_without_shuffle(spark, sample_dir, plan, query):
    physical_plan = plan(query(spark, sample_dir))
    assert (
        "Exchange" not in physical_plan and physical_plan.count("ArrowEvalPython") == 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan


def test_chat_and_secret_scan_plans_use_no_python_udfs(
    spark, sample_dir, plan, monkeypatch
):
    monkeypatch.setattr(secret_scans, "stored", lambda df: df)
    chats_df = queries.compute_chat_round_trip_digests(
        queries.read_table(spark, sample_dir, "conversations")
    )
    for df in (chats_df, queries.secret_spans(spark, sample_dir)):
        assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan(df))


def test_proximity_join_only_includes_addresses_from_texts_with_secrets(
    spark, monkeypatch
):
    joined_doc_ids = []
    original_confirmed = secret_scans._confirmed

    def spy_confirmed(df, reach):
        joined_doc_ids.extend(row.doc_id for row in df.select("row.doc_id").collect())
        return original_confirmed(df, reach)

    monkeypatch.setattr(secret_scans, "_confirmed", spy_confirmed)
    # The addresses and password are fake test data.
    addresses = "bob@mail.example at https://db.example"
    texts = [addresses, f"{addresses} passwd: hunter2"]
    secret_scans.scan_secrets(documents(spark, enumerate(texts)))
    assert joined_doc_ids == [1]


def test_skewed_word_is_distributed_across_shards(spark):
    texts = [generate_text(seed, 200, 5000).replace(" ", " hot ") for seed in range(50)]
    model = katz.fit(
        word_ids.tokenize(documents(spark, enumerate(texts))), shard_tokens=500
    )
    max_tokens, total_tokens = model.counts.agg(
        F.max("tokens"), F.sum("tokens")
    ).first()
    assert max_tokens < 0.15 * total_tokens


def test_dense_near_duplicate_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = np.arange(2048, dtype=np.uint64)
    pair_count = (
        np.sum(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4) // 2
    )
    edge_count = gray_index.find_similarity_edges(
        spark.range(len(fingerprints)).toDF("fingerprint"), 4
    ).count()
    assert len(fingerprints) - 1 <= edge_count < pair_count / 20
