"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from viewtide.sources.literals import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rows",
    "number",
    "count",
    "found",
    "spans",
    "score",
    "n_tokens",
    "ids",
    "fingerprint",
    "identity",
    "copy",
    "rank",
    "segment",
    "vector",
    "draw",
    "start",
    "piece",
    "prediction",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çødé 日本語 😀 end",
    "nul\x00byte",
    "\ufeffmarked",
]


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that the operators must ignore."""
    df = create_literal_df(spark, rows, StructType.fromDDL(schema)).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_rows(texts) -> list[tuple]:
    """Assign ids to the texts and add edge-case texts, a duplicate row and duplicate/null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def generate_text(seed: int, num_words: int, vocab_size: int = 1000) -> str:
    """Generate random text whose word frequencies follow a Zipf distribution."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return " ".join(
        f"w{n}"
        for n in random.Random(seed).choices(range(vocab_size), weights, k=num_words)
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
