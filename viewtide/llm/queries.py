"""Queries that apply each corpus operator to a full input table and summarize the output as digests.

Digests make runs easy to compare without storing the texts again. Each query takes a
SparkSession and the directory containing ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from viewtide.llm import (
    bpe,
    chat,
    decontamination,
    katz,
    language_id,
    secret_scans,
    simhash,
    substrings,
    top_k,
    word_ids,
)
from viewtide.llm.token_counts import count_tokens

TOKEN_LIMIT = 512
QUERY_EVERY = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = read_table(spark, sf_dir, "documents")
    counts_df = count_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    held_out = _is_in_fold(7, 2)
    corpus = word_ids.tokenize(
        read_table(spark, sf_dir, "documents"), training=~held_out
    )
    train_tokens = (
        lit(corpus.vocabulary.frequencies.tokens).cast("long").alias("train_tokens")
    )
    return katz.score(katz.fit(corpus), corpus).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    return encode_documents(read_table(spark, sf_dir, "documents")).drop("ids")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's packed token ``ids``, token count and round-trip digests."""
    return bpe.round_trip(docs, resolve_tokenizer_path("byte_bpe_50k.tiktoken")).select(
        "doc_id",
        (length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and digest the matched items."""
    tables = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and digest the rest."""
    deduplicated_df = substrings.remove_repeats(read_table(spark, sf_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def compute_chat_round_trip_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then digest the turns and loss text parsed back from the output."""
    parsed_df = chat.format_conversations(turns_df).withColumns(
        {
            "turns": chat.parse_turns(col("formatted")),
            "trained": chat.extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    strong_kinds = secret_scans.STRONG_RULE_NAMES
    return secret_scans.scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for every fiftieth vector id."""
    vectors = top_k.quantize(read_table(spark, sf_dir, "embeddings"))
    return top_k.search(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language_id.identify_languages(docs, train_language_identifier(docs))
    return predictions.select(
        "doc_id", _is_in_fold(3, 1).alias("held_out"), *predictions.columns[1:]
    )


def train_language_identifier(docs: DataFrame) -> language_id.LanguageIdentifier:
    """Train an identifier on two thirds of the documents, holding out the rest for evaluation."""
    return language_id.fit(docs.filter(~_is_in_fold(3, 1)))


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
