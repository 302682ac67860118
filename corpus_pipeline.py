"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve the document columns, including any extra ones. Ids may be
duplicated or null, and every stage returns an empty DataFrame for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from viewtide import build_session
from viewtide.llm import decontamination, language_id, secret_scans, simhash
from viewtide.llm.queries import encode_documents, train_language_identifier, read_table
from viewtide.llm.staging import staged, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are also dropped. A null ``lang`` only excludes a
    document from training.
    """
    return language_id.drop_rejected(docs, train_language_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Exact duplicate rows are reduced to one row. All null and empty texts form a single group.
    """
    return simhash.deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    return secret_scans.redact_secrets(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids (none for null text) and a digest of the decoded text."""
    return encode_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet. Intermediate outputs are deleted at the end.
    """
    *cleaning_stages, encoding_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for stage in cleaning_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return stored(encoding_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--input", required=True, help="folder of the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    args = parser.parse_args()
    run(build_session(args.cores), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
