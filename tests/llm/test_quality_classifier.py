"""Tests for the subword quality classifier: held-out predictions and training sample limits."""

import numpy as np
import pyarrow as pa
import pytest

from tests.frames import create_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_pass_through,
    create_documents_df,
    generate_low_quality_text,
    create_edge_case_documents_df,
    generate_text,
)
from ullage.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_classifier,
    sample_examples,
)

pytestmark = pytest.mark.side_by_side

EXAMPLES = [
    *((generate_text(seed, 20 + seed), 1) for seed in range(90)),
    *((generate_low_quality_text(seed, 20 + seed), 0) for seed in range(30)),
    (generate_text(0, 20), None),
    (generate_low_quality_text(0, 20), 7),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_quality_classifier(_create_labelled_df(spark, EXAMPLES))


def test_classifies_held_out_documents_using_full_text(spark, classifier):
    high_quality = [generate_text(seed, seed - 990) for seed in range(1000, 1100)]
    low_quality = [
        *(generate_low_quality_text(seed, 50) for seed in range(1000, 1030)),
        f"{generate_text(1, 3000)} {generate_low_quality_text(0, 60_000)}",
    ]
    scored_df = classifier.score(
        create_documents_df(spark, enumerate(high_quality + low_quality))
    )
    predicted = [
        label for _, label in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ]
    assert predicted == [1] * len(high_quality) + [0] * len(low_quality)


def test_score_is_softmax_of_mean_embedding_on_edge_cases(spark, classifier):
    scored_df = classifier.score(create_edge_case_documents_df(spark))
    assert_columns_pass_through(scored_df, ["score"])
    assert scored_df.count() == create_edge_case_documents_df(spark).count()
    for text, score in collect_sorted_rows(scored_df, "text", "score"):
        feature_groups = classifier.subwords.of(pa.array([text], pa.string()))
        vectors = classifier.embeddings[
            np.concatenate([group.values for group in feature_groups])
        ]
        mean = vectors.sum(axis=0, dtype=float) / max(len(vectors), 1)
        exp_logits = np.exp(mean @ classifier.output + classifier.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_row_order_and_duplicates_do_not_change_model(spark, classifier):
    refitted = fit_quality_classifier(
        _create_labelled_df(spark, EXAMPLES[::-1] * 2).repartition(5)
    )
    assert np.array_equal(refitted.embeddings, classifier.embeddings)


def test_sample_respects_row_and_byte_limits_without_truncating_text(spark):
    labelled_df = _create_labelled_df(spark, [*EXAMPLES, (None, 1)])
    assert sample_examples(labelled_df, TrainingConfig(max_examples=7)).count() == 7
    sample = collect_sorted_rows(
        sample_examples(labelled_df, TrainingConfig(max_bytes=8000)), "text", "label"
    )
    assert 6000 < sum(len(text or "") for text, _ in sample) <= 8000
    assert set(sample) <= {*EXAMPLES, (None, 1)}


def test_empty_training_set_scores_one_half_and_predicts_positive(spark):
    scored_df = fit_quality_classifier(_create_labelled_df(spark, [])).score(
        create_documents_df(spark, [(1, "any")])
    )
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)]


def _create_labelled_df(spark, rows):
    return create_df(spark, "text string, label int", rows)
