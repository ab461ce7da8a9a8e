"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.llm.counting import count_features
from ullage.llm.texts import (
    Ragged,
    normalize_code_points,
    map_texts,
    hash_ngrams,
    pad_words,
    to_buckets,
)

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model with a log prior and a row of feature log probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    orders: tuple[int, ...]
    bits: int

    def predict(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability, ``score``, based on the full ``text``.

        Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if
        the model has no languages. Ties are broken by language name. Rows are scored independently,
        so duplicate rows and null ids are preserved. The columns in ``keep`` (default: all) are
        passed through unless their names collide with the two output columns.
        """
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(self.log_probabilities)
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors
        orders = self.orders
        bits = self.bits

        def classify(texts: pa.Array) -> dict:
            letters = _normalize_letters(texts)
            predictions = np.full(len(texts), len(log_priors))
            posterior = np.zeros(len(texts))
            has_letters = letters.lengths() > 1
            if len(log_priors):
                features = _character_ngrams(letters, orders, bits)
                log_joint = log_priors + sum(
                    _sparse_product(f, log_probs_bc.value) for f in features
                )
                log_joint = log_joint[has_letters]
                predictions[has_letters] = log_joint.argmax(axis=1)
                posterior[has_letters] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return {"lang_pred": labels.take(predictions), "score": posterior}

        return map_texts(docs, classify, "lang_pred string, score double", keep)


def fit_language_identifier(
    labelled: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 4),
    bits: int = 16,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Fit the model on n-gram counts of the full ``text``, ignoring rows with a null ``lang``.

    A fraction ``smoothing`` of each language's probability mass is spread uniformly over all
    features, so the penalty for an unseen n-gram does not depend on the amount of training data.
    The broadcast matrix has at most ``max_languages`` rows of ``2 ** bits`` floats. Raises
    ``ValueError`` if there are more languages than that.
    """
    labelled = labelled.where(F.isnotnull("lang"))
    language_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"there are more than max_languages={max_languages} languages")
    languages = [row["lang"] for row in language_counts]
    doc_counts = np.array([row["count"] for row in language_counts], float)

    label_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    featurize = partial(language_features, orders=tuple(orders), bits=bits)
    counts = count_features(labelled, label_index, len(languages), featurize, bits)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / 2**bits
    ).astype(np.float32)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageIdentifier(
        tuple(languages), log_priors, log_probabilities, tuple(orders), bits
    )


def language_features(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> Iterator[Ragged]:
    """Return hashed n-grams of each order over the texts' lowercase letters and word boundaries."""
    return _character_ngrams(_normalize_letters(texts), orders, bits)


def _normalize_letters(texts: pa.Array) -> Ragged:
    return pad_words(normalize_code_points(texts, str.isalpha))


def _character_ngrams(
    letters: Ragged, orders: Sequence[int], bits: int
) -> Iterator[Ragged]:
    return (to_buckets(hash_ngrams(letters, order), bits) for order in orders)


def _sparse_product(features: Ragged, matrix: np.ndarray) -> np.ndarray:
    """Multiply a sparse text-by-feature matrix (CSR-style column indices) by ``matrix.T``."""
    return np.stack(
        [features.sums(row.take(features.values), float) for row in matrix], axis=1
    )
