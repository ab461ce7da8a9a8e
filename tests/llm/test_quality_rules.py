"""Tests for heuristic quality counts and likelihood-ratio filtering of low-quality text."""

from random import Random

import numpy as np
import pytest

from tests.frames import collect_sorted_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_columns_pass_through,
    create_documents_df,
    generate_low_quality_text,
    create_edge_case_documents_df,
    generate_text,
)
from ullage.llm.quality_rules import (
    QualityThresholds,
    drop_low_quality,
    fit_log_ratios,
    score_quality,
)

pytestmark = pytest.mark.side_by_side

ZERO_WEIGHTS = np.zeros(2**8)


def test_counts_match_reference_on_edge_cases(spark):
    docs = create_edge_case_documents_df(spark)
    scored_df = score_quality(docs, ZERO_WEIGHTS)
    assert_columns_pass_through(scored_df, ["kept"])
    rows = scored_df.collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert by_hand.compute_quality_counts(row.text).items() <= row.asDict().items()
        assert row.kept != row.base_failed


def test_thresholds_are_inclusive_and_long_texts_are_not_truncated(spark):
    def make_distinct_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(30) + " x" * 31,
    ]
    texts.append(make_distinct_words(200_000) + " x" * 200_001)
    scored_df = score_quality(
        create_documents_df(spark, enumerate(texts)),
        ZERO_WEIGHTS,
        QualityThresholds(min_log_ratio=0),
    )
    assert [
        is_kept for _, is_kept in collect_sorted_rows(scored_df, "doc_id", "kept")
    ] == [0, 1, 1, 0, 0]


def test_log_ratio_drops_low_quality_text_of_any_length_and_keeps_unseen_prose(spark):
    clean_rows = [(seed, generate_text(seed, 60 + seed)) for seed in range(400)]
    low_quality_rows = [
        (seed, generate_low_quality_text(seed, 60 + seed % 7 * 100))
        for seed in range(1000, 1090)
    ]
    raw_df = create_documents_df(spark, [*clean_rows, *low_quality_rows, (None, None)])
    log_ratios = fit_log_ratios(create_documents_df(spark, clean_rows[::2]), raw_df)
    filtered_df = drop_low_quality(raw_df, log_ratios)
    assert filtered_df.columns == raw_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == clean_rows


@pytest.mark.parametrize("size", [30, 600])
def test_drops_symbol_spam_and_keeps_prose_with_small_or_large_trusted_corpus(
    spark, size
):
    # Synthetic spam: prose with a run of symbols appended to every word.
    def generate_spam(seed):
        rng = Random(seed)
        return " ".join(
            word + 3 * rng.choice("#*$%&") for word in generate_text(seed, 100).split()
        )

    clean_rows = [
        (seed, generate_text(seed, 100) + " & 5% of $9" * (seed % 5 == 1))
        for seed in range(size)
    ]
    raw_df = create_documents_df(
        spark,
        [*clean_rows, *((seed, generate_spam(seed)) for seed in range(1000, 1003))],
    )
    log_ratios = fit_log_ratios(create_documents_df(spark, clean_rows[::2]), raw_df)
    assert (
        collect_sorted_rows(drop_low_quality(raw_df, log_ratios), "doc_id", "text")
        == clean_rows
    )


def test_log_ratios_use_smoothed_counts(spark):
    trusted_df = create_documents_df(spark, [(1, "a")] * 4)
    raw_df = create_documents_df(spark, [(1, "a"), (2, "b")] * 4)
    scored_df = score_quality(
        raw_df.distinct(), fit_log_ratios(trusted_df, raw_df, prior_count=1)
    )
    assert dict(collect_sorted_rows(scored_df, "text", "log_ratio")) == pytest.approx(
        {"a": np.log(5 / 3), "b": np.log(1 / 3)}
    )
    assert not fit_log_ratios(trusted_df.limit(0), raw_df).any()
