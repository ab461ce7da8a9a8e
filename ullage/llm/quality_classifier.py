"""Text quality classifier based on learned subword embeddings.

Each document is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, and a softmax layer maps that mean to class probabilities (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2017). The embeddings and layer are trained jointly with SGD.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import TEXT, valid_utf8_text
from ullage.llm.groups import exclusive_running_sum
from ullage.llm.texts import (
    Ragged,
    code_points,
    map_texts,
    hash_ngrams,
    pad_words,
    slice_batches,
    to_buckets,
    utf8,
    hash_word_bigrams,
    words,
)

LABELS = (0, 1)

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Subwords:
    """Feature hashing settings. Each of the ``2 ** bits`` buckets has its own embedding."""

    bits: int = 18
    character_orders: tuple[int, ...] = (3, 4, 5)

    def of(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the feature indices of each text, one feature type at a time."""
        word_hashes = words(utf8(texts)).hashes()
        characters = pad_words(code_points(texts))
        yield to_buckets(word_hashes, self.bits)
        yield to_buckets(hash_word_bigrams(word_hashes), self.bits)
        for order in self.character_orders:
            yield to_buckets(hash_ngrams(characters, order), self.bits)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` and ``max_bytes`` cap the training sample."""

    max_examples: int = 20_000
    max_bytes: int = 12 * 2**20
    dimensions: int = 8
    epochs: int = 3
    min_updates: int = 4_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted model: one embedding per feature, plus the softmax layer's weights and biases."""

    subwords: Subwords
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``score`` (the probability of label 1 given the full ``text``) and ``predicted``.

        A score of exactly 0.5 predicts 1. Null or empty text maps to the zero vector, so its score
        depends only on the biases. Rows are scored independently, so duplicate rows and null ids
        are preserved. Columns in ``keep`` (default: all) pass through unless their names collide
        with the new columns.
        """
        # The layer is linear, so it can be applied to each embedding before averaging.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_margins = docs.sparkSession.sparkContext.broadcast(margins)
        subwords = self.subwords
        intercept = float(self.bias[1] - self.bias[0])

        def classify(texts: pa.Array) -> dict:
            margin_sum = feature_count = 0
            for features in subwords.of(texts):
                margin_sum += features.sums(
                    broadcast_margins.value.take(features.values), float
                )
                feature_count += features.lengths()
            margin = intercept + margin_sum / np.maximum(feature_count, 1)
            score = 0.5 + 0.5 * np.tanh(margin / 2)
            return {"score": score, "predicted": score >= 0.5}

        return map_texts(docs, classify, "score double, predicted int", keep)


def fit_quality_classifier(
    labelled_docs: DataFrame,
    subwords: Subwords = Subwords(),
    config: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Fit a classifier on a bounded sample of ``text`` and ``label`` rows (1 = good, 0 = bad).

    Rows with any other label, including null, are ignored. With no examples, every text scores
    0.5. Training is deterministic regardless of row order and partitioning.
    """
    sample = (
        sample_examples(labelled_docs, config)
        .toArrow()
        .sort_by([("draw", "ascending")])
    )
    bags = [
        bag
        for batch in slice_batches(sample.to_batches())
        for bag in _build_feature_bags(batch[TEXT], subwords)
    ]
    return _train_sgd(bags, sample["label"].to_numpy(), subwords, config)


def sample_examples(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample up to ``max_examples`` distinct, untruncated examples within ``max_bytes`` of text.

    Examples are selected in order of the ``draw`` hash. Only hashes and sizes are shuffled to find
    the cutoff. Texts larger than a quarter of ``max_bytes`` are skipped.
    """
    examples = labelled_docs.where(F.col("label").isin(*LABELS)).select(
        valid_utf8_text(),
        F.col("label").cast("int"),
        F.xxhash64(F.lit(config.seed), TEXT, "label").alias("draw"),
        F.zeroifnull(F.octet_length(TEXT)).alias("size"),
    )
    examples = examples.where(F.col("size") <= config.max_bytes // 4)
    candidates = (
        examples.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(config.max_examples)
    )
    running_totals = candidates.withColumn(
        "bytes", exclusive_running_sum("size", [], ["draw"]) + F.col("size")
    )
    (cutoff_hash,) = (
        running_totals.where(F.col("bytes") <= config.max_bytes)
        .agg(F.max("draw"))
        .first()
    )
    return examples.where(F.col("draw") <= F.lit(cutoff_hash)).distinct()


def _build_feature_bags(texts: pa.Array, subwords: Subwords) -> list[FeatureBag]:
    """Return each text's distinct features and their relative frequencies."""
    feature_groups = list(subwords.of(texts))
    bags = []
    for row in range(len(texts)):
        features = np.concatenate([group[row] for group in feature_groups]).astype(
            np.int32
        )
        unique_features, counts = np.unique(features, return_counts=True)
        bags.append(
            (unique_features, (counts / max(len(features), 1)).astype(np.float32))
        )
    return bags


def _train_sgd(
    bags: Sequence[FeatureBag],
    labels: np.ndarray,
    subwords: Subwords,
    config: TrainingConfig,
) -> QualityClassifier:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

    Embedding updates are divided by the squared L2 norm of the bag's frequencies, so a document's
    mean embedding moves by the same amount regardless of how many features it has.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**subwords.bits, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, len(LABELS))).astype(
        np.float32
    )
    bias = np.zeros(len(LABELS), np.float32)

    epochs = max(config.epochs, -(-config.min_updates // len(bags))) if bags else 0
    example_order = [row for _ in range(epochs) for row in rng.permutation(len(bags))]
    for step, row in enumerate(example_order):
        features, frequencies = bags[row]
        vectors = embeddings.take(features, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output_weights + bias
        gradient = np.exp(logits - np.logaddexp.reduce(logits))
        gradient[labels[row]] -= 1
        gradient *= config.learning_rate * (1 - step / len(example_order))
        if len(features):
            embeddings[features] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), output_weights @ gradient
            )
        output_weights -= np.outer(mean_embedding, gradient)
        bias -= gradient
    return QualityClassifier(subwords, embeddings, output_weights, bias)
