"""Tests for the Bloom filter and Bloom-filtered joins, using standard joins as the reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpora import create_documents_df
from tests.watching import results_of
from ullage.llm import bloom, text_joins
from ullage.llm.text_joins import join_to_texts

# A third of the rows share one hot key. The lookup has that key twice, plus unmatched keys.
ROWS = [
    *((n, f"text {n}") for n in range(8000)),
    *[(0, "hot")] * 4000,
    (None, ""),
    (2**40, None),
]
LOOKUP_ROWS = [*((n, n % 7) for n in range(-8000, 8000, 10)), (0, None), (None, 1)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("count", [0, 1000, 2_000_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    members_df = spark.range(count).select(F.xxhash64("id"))
    bloom_filter = bloom.build_bloom_filter(members_df, count)
    assert len(bloom_filter.passing(members_df.toArrow().column(0).to_numpy())) == count
    non_members = np.random.default_rng(0).integers(-(2**63), 2**63, 1_000_000)
    assert len(bloom_filter.passing(non_members)) < 100


@pytest.mark.side_by_side
def test_bloom_filter_size_is_capped(spark):
    assert (
        len(bloom.build_bloom_filter(spark.range(1), 10**12).words.value)
        == bloom.MAX_WORDS
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_result_matches_standard_join(either, how):
    docs = create_documents_df(either, ROWS)
    lookup_df = create_df(either, "doc_id int, fact int", LOOKUP_ROWS)
    actual_df = join_to_texts(docs, lookup_df, ["doc_id"], how)
    expected_df = docs.join(lookup_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_shuffles_only_documents_with_matching_join_keys(tight):
    docs = create_documents_df(tight, ROWS)
    lookup_df = create_df(tight, "doc_id int, fact int", LOOKUP_ROWS[:-1])
    with results_of(
        text_joins, "salted_join", lambda _, df, *__: df.count()
    ) as shuffled_counts:
        join_to_texts(docs, lookup_df, ["doc_id"], "anti")
    assert shuffled_counts == [docs.join(lookup_df, "doc_id", "semi").count()]
