"""Test language identification on held-out texts and against a string-based naive Bayes model."""

import math
from collections import Counter

import pytest

from tests.frames import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_pass_through,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from ullage.llm.language_id import fit_language_identifier

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = {"en": 200, "de": 10, "ru": 10}
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return fit_language_identifier(
        create_documents_df(spark, [*rows, (1, None, "de"), (2, "ßßß", None)])
    )


def test_predicts_language_of_held_out_documents_from_full_text(spark, identifier):
    rows = [
        (n, generate_text(n, 8, lang), lang)
        for lang in SYLLABLES
        for n in range(1000, 1040)
    ]
    rows.append((0, generate_text(1, 30, "ru").upper(), "ru"))
    rows.append(
        (0, f"{generate_text(1, 2000)} {generate_text(1, 100_000, 'de')}", "de")
    )
    actual = collect_sorted_rows(
        identifier.predict(create_documents_df(spark, rows)), "lang", "lang_pred"
    )
    assert actual == sorted((lang, lang) for *_, lang in rows)


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions_df = identifier.predict(create_edge_case_documents_df(spark))
    assert_columns_pass_through(predictions_df, ["score"])
    rows = collect_sorted_rows(predictions_df, "text", "lang_pred", "score")
    assert len(rows) == create_edge_case_documents_df(spark).count()
    for text, lang, score in rows:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_score_equals_posterior_and_ties_break_alphabetically(spark):
    train_texts = {"a": "ab, ab", "b": "ab ab", "c": "bc"}
    rows = [(1, text, lang) for lang, text in train_texts.items()]
    model = fit_language_identifier(
        create_documents_df(spark, rows), orders=[2], smoothing=0.5
    )

    def likelihood(train_text):
        counts = Counter(train_text[i : i + 2] for i in range(len(train_text) - 1))
        return math.prod(
            counts[bigram] / counts.total() / 2 + 2**-17
            for bigram in (" a", "ab", "b ")
        )

    posterior = likelihood(" ab ab ") / (2 * likelihood(" ab ab ") + likelihood(" bc "))
    actual = collect_sorted_rows(
        model.predict(create_documents_df(spark, [(1, "AB!")])), "lang_pred", "score"
    )
    assert actual == [("a", pytest.approx(posterior))]
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_identifier(create_documents_df(spark, rows), max_languages=2)


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, [(1, "words")])
    assert collect_sorted_rows(
        fit_language_identifier(docs).predict(docs), "lang_pred"
    ) == [("und",)]
