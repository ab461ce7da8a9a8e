"""Test that the sampling temperature meets its targets and samples meet their token budgets."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.frames import collect_sorted_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    assert_columns_pass_through,
    create_documents_df,
    create_edge_case_documents_df,
)
from ullage.llm.mixing import (
    DRAW_COLUMNS,
    MixTarget,
    mix_sources,
    resample_sources,
    solve_temperature,
)

pytestmark = pytest.mark.side_by_side

TOKEN_COUNTS = np.array([9_000_000, 500_000, 400_000, 100_000])


def test_exponent_reaches_target_entropy_unless_capped_by_max_repeats():
    weights, _ = _solve_mixture(MixTarget(entropy=1.1, max_repeats=100))
    assert -weights @ np.log(weights) == pytest.approx(1.1)
    assert _solve_mixture(MixTarget(entropy=1.1, max_repeats=3))[
        1
    ].max() == pytest.approx(3)
    assert _solve_mixture(MixTarget(evenness=0))[1] == pytest.approx(1)
    assert _solve_mixture(MixTarget(evenness=1, max_repeats=100))[0] == pytest.approx(
        0.25, abs=1e-6
    )
    assert _solve_mixture(MixTarget(budget=10**12))[1] == pytest.approx(2)


def test_sampling_fills_source_budgets_with_full_epochs_of_permuted_blocks(either):
    doc_counts = {"hot": 3000, "small": 300, "smaller": 250, None: 200}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, None, None, source, 1000 + n % 7 * 500) for n, source in enumerate(sources)
    ]
    target = MixTarget(max_repeats=3.5)
    samples = mix_sources(
        create_documents_df(either, rows), target, F.col("n_chars")
    ).collect()
    reordered_df = mix_sources(
        create_documents_df(either, rows[::-1]).coalesce(1), target, F.col("n_chars")
    )
    assert sorted(samples, key=str) == sorted(reordered_df.collect(), key=str)

    samples_by_source = defaultdict(list)
    total_tokens = sum(row[-1] for row in rows)
    for sample in sorted(samples, key=lambda sample: sample.token_offset):
        samples_by_source[sample.source].append(sample)
    assert sum(
        group[0].weight for group in samples_by_source.values()
    ) == pytest.approx(1)
    for source, group in samples_by_source.items():
        *start_offsets, end_offset = accumulate(
            (sample.tokens for sample in group), initial=0
        )
        assert [sample.token_offset for sample in group] == start_offsets
        assert -1 <= group[0].weight * total_tokens - end_offset < 4000
        repeats_by_id = Counter(sample.doc_id for sample in group)
        counts = [
            repeats_by_id[n]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
    assert len(samples_by_source["hot"]) < 2000 and len(samples_by_source[None]) > 400
    first_epoch, second_epoch = (
        [s.block for s in samples_by_source["small"] if s.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_single_source_is_sampled_once_excluding_documents_without_words(spark):
    docs = create_edge_case_documents_df(spark)
    sampled_df = mix_sources(docs)
    assert_columns_pass_through(sampled_df, DRAW_COLUMNS)
    word_counts = [
        (n, len(by_hand.WORD_PATTERN.findall(t or "")))
        for n, t in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert collect_sorted_rows(sampled_df, "doc_id", "tokens") == [
        row for row in word_counts if row[1]
    ]
    assert resample_sources(docs).columns == docs.columns


@pytest.mark.parametrize("repeats", [1, 40])
@pytest.mark.parametrize("budget", [None, 0, 9000, 10**12])
def test_resampling_matches_mix_sources_and_avoids_shuffle_for_distinct_rows(
    spark, budget, repeats
):
    sources = ["hot"] * 6 + ["small", None]
    rows = [
        (n, None, None, sources[n % 8], n % 7 * 500) for n in range(2000 // repeats)
    ] * repeats
    docs = create_documents_df(spark, rows)
    target = MixTarget(max_repeats=3, budget=budget, seed=repeats)
    resampled_df = resample_sources(docs, target, F.col("n_chars"))
    assert collect_sorted_rows(resampled_df) == collect_sorted_rows(
        mix_sources(docs, target, F.col("n_chars")), *docs.columns
    )
    assert repeats > 1 or "hashpartitioning" not in get_physical_plan(resampled_df)


def _solve_mixture(target):
    """Return the sampling weight and number of epochs for each source."""
    solution = solve_temperature(TOKEN_COUNTS, np.ones(len(TOKEN_COUNTS)), target)
    weights = TOKEN_COUNTS**solution.exponent / solution.normaliser
    return weights, weights * solution.budget / TOKEN_COUNTS
