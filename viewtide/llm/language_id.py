"""Identify a text's language by selecting the character model with the lowest cross-entropy.

Spark draws a bounded sample of each language's labelled texts and counts its n-grams. The remaining
labelled texts are used to calibrate thresholds for rejecting texts that even the best model fits
poorly. Prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    median,
    octet_length,
    percentile,
    posexplode_outer,
    row_number,
    substr,
    when,
    xxhash64,
)

from viewtide.llm.character_models import Level, NgramExtractor, compute_cross_entropies
from viewtide.llm.staging import stored
from viewtide.llm.texts import (
    to_code_points,
    apply_text_kernel,
    slice_texts_by_bytes,
    sanitize_text,
)
from viewtide.operators.skew import lookup_join

UNDETERMINED = "und"
NGRAM_ORDER = 4
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 8 << 20
MAX_NGRAMS = 20_000_000
# Hold out every fifth sampled text, so that even a rare language has calibration data.
HOLDOUT_EVERY = 5
FALSE_REJECTION_RATE = 0.001


class LanguageIdentifier(NamedTuple):
    """Per-language models and the cross-entropy thresholds above which a text is rejected."""

    reader: NgramExtractor
    languages: list[str]
    models: list[list[Level]]
    limits: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct column with the prediction fields described in ``identify_languages``."""
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return apply_text_kernel(text, schema, lambda: self._predict)

    def _predict(self, texts: pa.Array) -> list:
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        entropies, lengths = compute_cross_entropies(
            self.reader, self.models, texts.to_pylist()
        )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        likelihood_ratios = np.exp2(
            (min_entropy[:, None] - entropies) * lengths[:, None]
        )
        return [
            pa.array(self.languages)
            .take(pa.array(best_idx, mask=is_empty))
            .fill_null(UNDETERMINED),
            np.where(is_empty, 0, 1 / likelihood_ratios.sum(axis=1)),
            pa.array(min_entropy, mask=is_empty),
            is_empty | (min_entropy > self.limits[best_idx]),
        ]


def fit(
    labelled: DataFrame,
    order: int = NGRAM_ORDER,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on the rows of ``labelled(text, lang)`` that have a language and contain a letter.

    For each language, up to ``sample_rows`` distinct, untruncated texts are sampled by hash,
    stopping once ``sample_bytes`` is reached. The models are sent to every task, so a sample with
    more than ``MAX_NGRAMS`` n-grams across all languages raises ``ValueError``.

    The thresholds reject at most about ``false_rejection_rate`` of each language's held-out texts.
    """
    texts = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    texts = texts.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", xxhash64("lang", "text"))
    extractor = NgramExtractor(order)
    sample_hashes = stored(_sample_text_hashes(texts, sample_rows, sample_bytes))
    counts = _kneser_ney_counts(
        lookup_join(texts, sample_hashes, "draw", "left_semi").distinct(), extractor
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    models = [
        _build_model_levels(counts.filter(pc.field("lang") == lang), order)
        for lang in languages
    ]
    uncalibrated = LanguageIdentifier(
        extractor, languages, models, np.full(len(languages), np.inf)
    )
    return _calibrate_thresholds(
        uncalibrated,
        lookup_join(texts, sample_hashes, "draw", "left_anti"),
        false_rejection_rate,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each document's language from its full ``text`` alone.

    Returns ``doc_id``, ``lang_pred``, its ``score`` (the posterior over the trained languages), its
    ``cross_entropy`` in bits per character, and ``rejected`` (whether that exceeds the language's
    threshold). Ties are broken by language name. Null texts, texts without letters, and all texts
    if there was no training data are labelled ``und`` with score 0 and rejected. Each input row
    produces one output row, including duplicates and null ids. Other columns are ignored. Texts are
    never truncated, and empty input produces no rows.
    """
    predictions = docs.select(
        "doc_id", identifier.predict(sanitize_text()).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows of ``docs`` that ``identify_languages`` does not reject, unchanged."""
    return docs.filter(~identifier.predict(sanitize_text())["rejected"])


def _sample_text_hashes(texts: DataFrame, max_rows: int, size: int) -> DataFrame:
    """Return the hashes of each language's training sample, without shuffling the texts."""
    window = Window.partitionBy("lang").orderBy("draw")
    hashes = texts.select("lang", "draw", octet_length("text").alias("size")).distinct()
    # Spark applies this limit in every task before the shuffle, so no task sees a whole language.
    hashes = hashes.withColumn("place", row_number().over(window)).filter(
        col("place") <= max_rows
    )
    hashes = hashes.filter(col("place") % HOLDOUT_EVERY != 0)
    hashes = hashes.withColumn("before", F.sum("size").over(window) - col("size"))
    return hashes.filter(col("before") < size).select("draw")


def _calibrate_thresholds(
    identifier: LanguageIdentifier, texts: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Return the identifier with rejection thresholds calibrated on held-out labelled texts."""
    extractor, languages, models, _ = identifier

    def score_batch(batch: pa.Array) -> list:
        # Rounding limits the number of distinct values, which bounds the memory used by percentiles.
        return [
            compute_cross_entropies(extractor, models, batch.to_pylist())[0]
            .round(2)
            .tolist()
        ]

    entropy_col = apply_text_kernel(
        col("text"), "bits array<double>", lambda: score_batch
    )["bits"].alias("bits")
    scored = texts.select("lang", entropy_col)
    scored = scored.select("lang", posexplode_outer("bits").alias("model", "bits"))
    is_same_lang = col("lang") == lit(languages).cast("array<string>")[col("model")]
    same_lang_entropy = when(is_same_lang, col("bits"))
    other_lang_entropy = when(~is_same_lang, col("bits"))
    stats = scored.groupBy("model").agg(
        median(same_lang_entropy),
        percentile(same_lang_entropy, 1 - false_rejection_rate),
        median(other_lang_entropy),
    )
    thresholds = identifier.limits.copy()
    for model_idx, *entropies in stats.collect():
        thresholds[model_idx] = _compute_rejection_threshold(
            models[model_idx], *entropies
        )
    return identifier._replace(limits=thresholds)


def _kneser_ney_counts(sample: DataFrame, extractor: NgramExtractor) -> pa.Table:
    """Compute raw counts for the highest-order n-grams and continuation counts for lower orders."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in slice_texts_by_bytes(texts):
                    ngrams, ngram_ids, _ = extractor.read(texts[text_slice].to_pylist())
                    ngram_strings = pa.array(
                        ngrams.view(f"U{extractor.order}").ravel().tolist(), pa.string()
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngram_strings,
                        np.bincount(ngram_ids),
                    ]
                    yield pa.record_batch(columns, names=["lang", "gram", "count"])

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram string, count long"
    )
    levels = [
        stored(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
    ]
    if levels[0].count() > MAX_NGRAMS:
        raise ValueError(
            "the models would be too large for a task; lower sample_bytes or order"
        )
    while len(levels) < extractor.order:
        levels.append(
            levels[-1].groupBy("lang", substr("gram", lit(2)).alias("gram")).count()
        )
    return reduce(DataFrame.union, levels).toArrow()


def _build_model_levels(counts: pa.Table, order: int) -> list[Level]:
    levels = []
    for n in range(1, order + 1):
        level_counts = counts.filter(pc.equal(pc.utf8_length(counts["gram"]), n))
        ngrams = to_code_points("".join(level_counts["gram"].to_pylist())).reshape(
            -1, n
        )
        levels.append(Level.of(ngrams, level_counts["count"].to_numpy()))
    return levels


def _compute_rejection_threshold(
    model: list[Level],
    same_lang_median: float | None,
    same_lang_quantile: float | None,
    other_lang_median: float | None,
) -> float:
    """Return the midpoint of the two median cross-entropies, but at least ``same_lang_quantile``.

    The entropy of a uniform distribution over the language's characters replaces a median that has
    no held-out texts, and is also a lower bound on ``other_lang_median``.
    """
    uniform_entropy = np.log2(len(model[0].grams))
    return max(
        same_lang_quantile or 0,
        (
            (same_lang_median or uniform_entropy)
            + max(other_lang_median or 0, uniform_entropy)
        )
        / 2,
    )
