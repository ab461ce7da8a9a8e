"""Tests for PII detection: base spans against reference regexes, and the boosted-tree classifier.

All addresses, numbers and credentials here are synthetic test data.
"""

from random import Random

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
    generate_text,
)
from ullage.llm.boosting import (
    BoostingParams,
    logistic,
    fit_platt_scaling,
    find_threshold_for_precision,
)
from ullage.llm.pii import fit_pii_detector
from ullage.llm.pii_candidates import KINDS, find_candidate_spans
from ullage.llm.pii_examples import generate_synthetic_examples

pytestmark = pytest.mark.side_by_side

REDACTIONS = {
    "😀 write to jo.doe@example.com, now": "😀 write to [EMAIL], now",
    "jane [at] example [dot] org wrote": "[EMAIL] wrote",
    "email: maria.lang at example.com": "email: [EMAIL]",
    "from 10.0.0.1 or 2001:db8::8a2e:370:7334.": "from [IP] or [IP].",
    "+1 (415) 555-0134, or (415) 555-0199 at night": "[PHONE], or [PHONE] at night",
    "phone 4155550134, but not order 4155550134": "phone [PHONE], but not order 4155550134",
    "card 4111 1111 1111 1111 12 26 expired": "card [CARD] 12 26 expired",
    "SSN 219-09-9999 on file": "SSN [NATIONAL_ID] on file",
    "set password=f0e93b7692941a44a8 first": "set password=[SECRET] first",
    "4111111111111111@example.com twice": "[EMAIL] twice",
}
NON_PII_TEXTS = [
    "Released on 2024-03-15 at 12:30:45, version 2.0, for 1 250 000 people in 1914-1918.",
    "commit 76ce86d4952db1ee140095c8f6e334d186126d15 fixed it; see https://example.com/fixes",
    "tracking 4111 1111 1111 1112 and ISBN 978-3-161-48410-0",
    "It is hosted at example.com, where pi is 3.14159265 and the note: nothing.",
]


@pytest.fixture(scope="module")
def detector(spark):
    corpus = create_documents_df(
        spark, [(n, generate_text(n, 20)) for n in range(3000)]
    )
    return fit_pii_detector(generate_synthetic_examples(corpus))


def test_base_spans_are_leftmost_valid_matches(spark, detector):
    rng = Random(4)
    fragments = "a|é|😀|@|.|-|+| |(|)|0|1|25|256|007|b.c|1.2|4111 1111|1111|\n|_".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    texts += [
        "a@b.c.d@e.f",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111-1111 1111-1111",
    ]
    texts += ["0" * 5000 + "1.2.3.4", "+49 30 1234567 ", "+1 234", *REDACTIONS]
    rows = collect_sorted_rows(
        detector.detect(create_documents_df(spark, enumerate(texts))), "doc_id", "spans"
    )
    base_spans = [[tuple(span)[:3] for span in spans if span.base] for _, spans in rows]
    assert base_spans == [by_hand.find_base_pii_spans(text) for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == set(
        by_hand.BASE_PATTERNS
    )


def test_redacts_based_on_format_and_context(spark, detector):
    expected = {**REDACTIONS, **{text: text for text in NON_PII_TEXTS}}
    result_df = detector.detect(create_documents_df(spark, enumerate(expected)))
    assert dict(collect_sorted_rows(result_df, "text", "redacted")) == expected


def test_candidates_include_all_standalone_synthetic_values(spark):
    standalone_df = generate_synthetic_examples(
        create_documents_df(spark, []), 2000
    ).select("text", F.inline("spans"))
    rows = standalone_df.withColumn(
        "proposed", find_candidate_spans(F.col("text"))
    ).collect()
    assert {row.kind for row in rows} == set(KINDS)
    for row in rows:
        candidates = [(KINDS[span.kind], span.start, span.end) for span in row.proposed]
        assert (row.kind, row.start, row.end) in candidates, row.text


def test_detects_unseen_synthetic_values_with_few_false_positives(spark, detector):
    examples = generate_synthetic_examples(
        create_documents_df(spark, [(1, generate_text(1, 9, "de"))]), 2000, seed=1
    )
    result_df = detector.detect(examples.withColumn("planted", F.size("spans") > 0))
    detection_rates = dict(
        collect_sorted_rows(
            result_df.groupBy("planted").agg(F.avg((F.size("spans") > 0).cast("int")))
        )
    )
    assert detection_rates[True] > 0.95 and detection_rates[False] < 0.03


def test_long_tokens_and_many_spans_take_linear_time(spark, detector):
    texts = ["a" * 500_000 + " @", "1" * 200_000 + " 1.", "x@" + "a." * 50_000]
    texts.append("é 1.2.3.4 " * 20_000)
    result_df = detector.detect(create_documents_df(spark, enumerate(texts)))
    assert [
        text for _, text in collect_sorted_rows(result_df, "doc_id", "redacted")
    ] == [
        *texts[:2],
        "[EMAIL].",
        "é [IP] " * 20_000,
    ]


def test_preserves_edge_case_rows_without_shuffles_or_python_udfs(spark, detector):
    docs = create_edge_case_documents_df(spark)
    result_df = detector.detect(docs)
    assert_columns_pass_through(result_df, ["spans"])
    assert collect_sorted_rows(result_df, "doc_id", "redacted") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange") == get_physical_plan(docs).count("Exchange")
    assert not [
        operator for operator in ("Python", "Arrow", "Pandas") if operator in plan
    ]


def test_empty_training_set_detects_only_base_spans(spark):
    docs = create_documents_df(spark, [(1, "a@b.cc or call (415) 555-0199")])
    untrained_detector = fit_pii_detector(generate_synthetic_examples(docs, 1).limit(0))
    assert collect_sorted_rows(untrained_detector.detect(docs), "redacted") == [
        ("[EMAIL] or call (415) 555-0199",)
    ]


def test_trees_learn_feature_interaction_and_sql_matches_predictions(spark):
    features = np.array([[0, 0], [0, 5], [3, 0], [3, 5]])
    positives = np.array([10, 80, 95, 30])
    row_counts = np.full(4, 100)
    trees = BoostingParams(min_gain=0.001).fit(features, positives, row_counts)
    margins = sum(tree.predict(features) for tree in trees)
    assert logistic(margins) == pytest.approx(positives / row_counts, abs=0.01)
    margin_exprs = [
        " + ".join(tree.sql(f"array({a}, {b})") for tree in trees) for a, b in features
    ]
    assert spark.range(1).selectExpr(*margin_exprs).first() == pytest.approx(margins)


def test_calibration_corrects_overconfidence_and_thresholds_meet_target_precision():
    margins = np.array([-4.0, 0, 2, 8])
    row_counts = np.full(4, 10**6)
    positives = row_counts * logistic(margins / 2 + 1)
    assert fit_platt_scaling(margins, positives, row_counts) == pytest.approx(
        (0.5, 1), abs=0.01
    )
    probabilities = positives / row_counts
    assert find_threshold_for_precision(
        0.9, probabilities, positives, row_counts
    ) == pytest.approx(probabilities[2])
    assert (
        find_threshold_for_precision(0.9999, probabilities, positives, row_counts) > 1
    )
