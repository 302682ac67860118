"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Candidate passages come from a compacted de Bruijn graph. Each is then verified against the source
text, so collisions in the short hashes used to build the graph cannot cause an incorrect removal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from viewtide.llm import de_bruijn
from viewtide.llm.expressions import gaps, let
from viewtide.llm.staging import stored
from viewtide.llm.texts import WORD_PATTERN, sanitize_text
from viewtide.operators.skew import lookup_join

WINDOW_SIZE = 35
PATH_KEY_COLUMNS = ["home_row", "home_start"]


def remove_repeats(
    docs: DataFrame, window_size: int = WINDOW_SIZE, key_bits: int = de_bruijn.KEY_BITS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window_size`` words that occurs more than once.

    All occurrences are removed, including repeats within one text. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_spans`` as ``(start, end)`` word offsets, and ``kept_text``, the remaining
    words joined by one space. A null text has no words, and nothing is removed from a text shorter
    than the window. Each input row produces one output row, including null ids; duplicate rows
    count as repeats. Other columns are ignored. Texts are never truncated, and empty input produces
    no rows.

    ``key_bits`` trades shuffle size for verification work and does not change the result.
    """
    row_id = monotonically_increasing_id().alias("row")
    texts_df = stored(docs.select(row_id, "doc_id", sanitize_text().alias("text")))
    candidates_df = de_bruijn.split_walks_into_paths(
        stored(de_bruijn.build_walks(texts_df, window_size, key_bits))
    )
    span = struct("start", (col("start") + col("edges") + window_size - 1).alias("end"))
    repeats = _verify_repeats(candidates_df, texts_df, window_size).groupBy("row")
    repeats = stored(repeats.agg(sort_array(collect_list(span)).alias("spans")))
    spans = coalesce("spans", array().cast(repeats.schema["spans"].dataType))

    def remove_spans(words: Column) -> Column:
        def build_result(kept_spans: Column) -> Column:
            n_kept = aggregate(
                kept_spans, lit(0), lambda acc, gap: acc + gap["end"] - gap["start"]
            )
            passages = transform(
                kept_spans,
                lambda gap: _extract_passage(words, gap["start"], gap["end"]),
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                (size(words) - n_kept).cast("long").alias("n_removed"),
                kept_spans.alias("kept_spans"),
                array_join(passages, " ").alias("kept_text"),
            )

        return let(
            F.filter(gaps(spans, size(words)), lambda gap: gap["start"] < gap["end"]),
            build_result,
        )

    joined_df = texts_df.join(repeats, "row", "left")
    return joined_df.select(
        "doc_id", inline(array(let(_extract_words(), remove_spans)))
    )


def _verify_repeats(
    occurrences_df: DataFrame, texts_df: DataFrame, window_size: int
) -> DataFrame:
    """Return the edge runs ``(row, start, edges)`` whose words are verified to occur more than once.

    A path is accepted if all its occurrences have the same digest. Otherwise it contains a hash
    collision, and its edges are verified individually.
    """
    digests_df = stored(_with_digests(occurrences_df, texts_df, window_size))
    digest_counts_df = (
        digests_df.select(*PATH_KEY_COLUMNS, "digest")
        .distinct()
        .groupBy(*PATH_KEY_COLUMNS)
        .count()
    )
    collisions_df = stored(
        digest_counts_df.filter("count > 1").select(*PATH_KEY_COLUMNS)
    )
    edge_start = explode(sequence("start", col("start") + col("edges") - 1))
    edges_df = (
        digests_df.join(collisions_df, PATH_KEY_COLUMNS, "left_semi")
        .drop("digest")
        .withColumn("start", edge_start)
    )
    edges_df = _with_digests(
        edges_df.withColumn("edges", lit(1).cast("long")), texts_df, window_size
    )
    edges_df = stored(edges_df)
    duplicate_digests_df = edges_df.groupBy("digest").count().filter("count > 1")
    verified_edges_df = lookup_join(
        edges_df, duplicate_digests_df, "digest", "left_semi"
    )
    return digests_df.join(collisions_df, PATH_KEY_COLUMNS, "left_anti").unionByName(
        verified_edges_df
    )


def _with_digests(
    occurrences_df: DataFrame, texts_df: DataFrame, window_size: int
) -> DataFrame:
    """Add the SHA-256 ``digest`` of the words at each occurrence, splitting each text only once."""

    def add_digest(words: Column, run: Column) -> Column:
        passage = _extract_passage(
            words, run["start"], run["start"] + run["edges"] + window_size - 1
        )
        return run.withField("digest", unhex(sha2(passage, 256)))

    runs = collect_list(struct("start", "edges", *PATH_KEY_COLUMNS)).alias("runs")
    joined_df = texts_df.join(stored(occurrences_df.groupBy("row").agg(runs)), "row")
    digests = let(
        _extract_words(),
        lambda words: transform("runs", lambda run: add_digest(words, run)),
    )
    return joined_df.select("row", inline(digests))


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(WORD_PATTERN), 0)


def _extract_passage(words: Column, start: Column, end: Column) -> Column:
    return array_join(
        F.slice(words, (start + 1).cast("int"), (end - start).cast("int")), " "
    )
