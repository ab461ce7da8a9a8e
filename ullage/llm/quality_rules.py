"""Quality filtering with count-based heuristics and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed words, word bigrams and symbol runs, one fitted on
trusted documents and one on the raw corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). The log ratio is normalised by the n-gram count and compared with a
fixed threshold, so the decision is deterministic and independent of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.llm.columns import TEXT
from ullage.llm.counting import count_features
from ullage.llm.texts import (
    Ragged,
    Spans,
    TextTransform,
    find_spans,
    apply_text_udf,
    is_whitespace,
    map_texts,
    mix64,
    hash_ngrams,
    split_into_runs,
    to_buckets,
    utf8,
    hash_word_bigrams,
    words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. The log ratio is in nats per n-gram."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.15


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    bits: int = 18,
    prior_count: float = 8.0,
) -> np.ndarray:
    """Estimate the trusted-to-raw log probability ratio for each of ``2 ** bits`` n-gram buckets.

    Counts cover the full ``text`` of every row in both DataFrames. Raw counts are scaled to the
    trusted total before both are smoothed with ``prior_count``, so rare n-grams get a log ratio
    near zero. If either DataFrame has no words, all log ratios are zero and only the count-based
    rules reject documents.
    """
    combined_docs = trusted_docs.select(TEXT, F.lit(0).alias("side")).union(
        raw_docs.select(TEXT, F.lit(1))
    )

    def featurize(texts: pa.Array) -> list[Ragged]:
        characters = utf8(texts)
        return extract_text_features(characters, words(characters).hashes(), bits)

    trusted_counts, raw_counts = count_features(
        combined_docs, F.col("side"), 2, featurize, bits
    )
    if not raw_counts.any():
        return np.zeros(2**bits)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add counts, the mean log ratio and pass/fail flags for each full ``text``, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated trigram. ``base_failed`` flags too few words or too many repeated words.
    ``kept`` is true when those checks pass and the log ratio meets its threshold.

    Null or empty text gets zero for every metric and fails. Thresholds are inclusive. Rows are
    scored independently, so duplicate rows and null ids are preserved. Columns in ``keep``
    (default: all) pass through unless their names collide with the new columns.
    """
    return map_texts(
        docs,
        _make_quality_scorer(docs.sparkSession, log_ratios, thresholds),
        VERDICT_SCHEMA,
        keep,
    )


def drop_low_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with the schema of ``docs``."""
    quality = apply_text_udf(
        _make_quality_scorer(docs.sparkSession, log_ratios, thresholds), VERDICT_SCHEMA
    )
    return docs.where(quality["kept"])


def extract_text_features(
    characters: Ragged, word_hashes: Ragged, bits: int
) -> list[Ragged]:
    """Return the bucket indices of each text's words, word bigrams and symbol runs.

    Words with symbols attached are too rare to score reliably without a large trusted corpus. The
    symbol runs themselves recur across words, so even a small corpus has enough of them.
    """
    symbol_hashes = find_spans(characters, _is_symbol(characters)).hashes()
    return [
        to_buckets(hashes, bits)
        for hashes in (word_hashes, hash_word_bigrams(word_hashes), symbol_hashes)
    ]


def _is_symbol(characters: Ragged) -> np.ndarray:
    return np.logical_or.reduce([characters.values == symbol for symbol in SYMBOLS])


def _make_quality_scorer(
    spark: SparkSession, log_ratios: np.ndarray, thresholds: QualityThresholds
) -> TextTransform:
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)
    bits = len(log_ratios).bit_length() - 1

    def score_batch(texts: pa.Array) -> dict:
        characters = utf8(texts)
        word_spans = words(characters)
        word_hashes = word_spans.hashes()
        feature_groups = extract_text_features(characters, word_hashes, bits)
        log_ratio_sum = sum(
            group.sums(broadcast_ratios.value[group.values], float)
            for group in feature_groups
        )
        log_ratio = log_ratio_sum / np.maximum(
            sum(group.lengths() for group in feature_groups), 1
        )

        n_words = word_hashes.lengths()
        n_repeat_words = _count_repeated_words(word_hashes)
        too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        base_failed = (n_words < thresholds.min_words) | too_repetitive
        is_leading_byte = characters.values & 0xC0 != 0x80
        return {
            "n_words": n_words,
            "word_chars": characters.sums(
                is_leading_byte & ~is_whitespace(characters.values)
            ),
            "n_symbols": characters.sums(_is_symbol(characters)),
            "n_dup_lines": _count_duplicate_lines(word_spans),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= thresholds.min_log_ratio),
            "log_ratio": log_ratio,
        }

    return score_batch


def _count_duplicate_lines(word_spans: Spans) -> np.ndarray:
    lines = find_spans(word_spans.characters, word_spans.characters.values != ord("\n"))
    word_start, word_end = np.searchsorted(
        word_spans.starts, [lines.starts, lines.ends]
    )
    line_hashes = lines.hashes().where(word_end > word_start)
    order, runs = _group_equal_hashes(line_hashes)
    return np.bincount(
        line_hashes.owners()[order[runs.positions() > 0]], minlength=len(line_hashes)
    )


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    trigrams = hash_ngrams(word_hashes, REPEAT_WINDOW)
    order, runs = _group_equal_hashes(trigrams)
    repeated_indices = order[np.repeat(runs.lengths() > 1, runs.lengths())]
    window_starts = (
        repeated_indices
        + (word_hashes.bounds - trigrams.bounds)[trigrams.owners()[repeated_indices]]
    )
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[window_starts + offset] = True
    return word_hashes.sums(is_covered)


def _group_equal_hashes(hashes: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return sort indices that group equal hashes within each text, and the resulting runs."""
    keys = hashes.values + np.repeat(mix64(np.arange(len(hashes))), hashes.lengths())
    order = np.argsort(keys)
    return order, split_into_runs(keys[order])
