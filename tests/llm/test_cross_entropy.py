"""Test cross-entropy losses against pure-Python reference n-gram models."""

import pytest
from pyspark.sql import functions as F

from tests.frames import collect_sorted_rows
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from ullage.llm.cross_entropy import NgramConfig, cross_entropy_difference

pytestmark = pytest.mark.side_by_side

ROWS = [
    (None, generate_text(0, 9), "de"),
    *(
        (n, text, ("de", None)[n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS)
        if "İ" not in str(text)
    ),
    *((n, generate_text(n, n, "de"), "de") for n in range(20, 60)),
    *((n, generate_text(n, n), "en") for n in range(60, 140)),
    *[(200, "of the " * 40, "en")] * 60,
    *((n, generate_text(n, 40, "de").upper(), None) for n in range(300, 310)),
    (400, generate_text(400, 30_000), "en"),
]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_and_rank_unlabelled_target_text_first(tight, order):
    docs = with_conflicting_columns(create_documents_df(tight, ROWS))
    scores_df = cross_entropy_difference(
        docs, F.col("lang") == "de", NgramConfig(order, 30.0)
    )
    ids, texts, langs = zip(*ROWS)
    expected = by_hand.compute_leave_one_out_losses(
        texts, [lang == "de" for lang in langs], order, 30.0
    )
    assert collect_sorted_rows(
        scores_df, "doc_id", "target_loss", "background_loss"
    ) == [
        (doc_id, *map(pytest.approx, losses)) for doc_id, losses in zip(ids, expected)
    ]
    loss_diffs = dict(collect_sorted_rows(scores_df, "doc_id", "loss_difference"))
    assert max(map(loss_diffs.get, range(300, 310))) < min(
        map(loss_diffs.get, range(60, 140))
    )


def test_vocabulary_keeps_words_seen_twice_in_corpus_over_two_million_words(spark):
    # Both the rare words and the gibberish are synthetic.
    rare, gibberish = (
        " ".join(f"{prefix}{n}" for n in range(50)) for prefix in ("rare", "xq")
    )
    texts = [rare, rare, gibberish, *[generate_text(1, 1000)] * 2100]
    scores_df = cross_entropy_difference(
        create_documents_df(spark, enumerate(texts)), F.col("doc_id") == 0
    )
    loss_diffs = dict(collect_sorted_rows(scores_df, "doc_id", "loss_difference"))
    assert loss_diffs[1] < loss_diffs[2] - 0.5
    expected = by_hand.compute_leave_one_out_losses(
        texts, [n == 0 for n in range(len(texts))], 2, 2000.0
    )
    assert collect_sorted_rows(
        scores_df, "doc_id", "target_loss", "background_loss"
    ) == [
        (doc_id, *map(pytest.approx, losses)) for doc_id, losses in enumerate(expected)
    ]


def test_corpus_without_words_is_scored_on_end_tokens(spark):
    scores_df = cross_entropy_difference(
        create_documents_df(spark, [(1, ""), (2, None)]), F.lit(True)
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_tokens", "loss_difference") == [
        (1, 1, 0),
        (2, 1, 0),
    ]


def test_loss_differences_are_zero_when_target_is_empty(spark):
    scores_df = cross_entropy_difference(
        create_documents_df(spark, [(1, "a a b"), (2, None)]), F.lit(False)
    )
    assert collect_sorted_rows(scores_df, "doc_id", "n_tokens", "loss_difference") == [
        (1, 4, 0),
        (2, 1, 0),
    ]
