"""Score documents by the difference between their losses under two n-gram language models.

The target model is fitted on target documents and the background model on the whole corpus (Moore
and Lewis, "Intelligent Selection of Language Model Training Data", 2010). Both use the same
vocabulary, order and smoothing, and the background counts are scaled to the target's size.

The vocabulary and the n-gram counts grow with the corpus, so neither is collected to the driver.
The corpus is encoded once, in *chunks* of documents. Each chunk's distinct words are hash
partitioned and aggregated to identify rare words. Its distinct n-gram counts are then aggregated
the same way, and the corpus-wide totals are returned in request order to score its tokens. Words
and n-grams are shuffled as 64-bit hashes, once per chunk regardless of frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.functions.columns import sums
from ullage.llm.columns import DOC_ID, TEXT, valid_utf8_text
from ullage.llm.lots import (
    HASH_PARTITION,
    count_hash_partitions,
    pack_by_partition,
    entries,
    assign_hash_partitions,
)
from ullage.llm.texts import (
    Ragged,
    lengths_to_bounds,
    mix64,
    split_into_runs,
    slice_batches,
    utf8,
    words,
)
from ullage.session import settings
from ullage.sources.workspace import ScratchSpace, materialize, scratch

END, UNKNOWN, FIRST_WORD = 1, 2, 3

_MODELS = ("target", "background")
_CHUNK_BYTES = 2**22
# Each step is materialized, so its shuffle files can be deleted before the next step runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_CHUNK_SCHEMA = (
    "ids array<bigint>, in_target array<boolean>, lengths array<bigint>, "
    "hashes binary, tokens binary"
)
_WORD_COUNTS_SCHEMA = (
    f"{HASH_PARTITION} int, word array<bigint>, times array<int>, chunk bigint"
)
_VOCAB_REPLY_SCHEMA = (
    f"{HASH_PARTITION} int, chunk bigint, known array<boolean>, first_known bigint"
)
_NGRAM_REQUEST_SCHEMA = f"{HASH_PARTITION} int, key array<bigint>, target array<int>, background array<int>, chunk bigint"
_NGRAM_REPLY_SCHEMA = (
    f"{HASH_PARTITION} int, chunk bigint, target array<float>, background array<float>"
)
_SCORE_SCHEMA = (
    f"{DOC_ID} bigint, in_target boolean, n_tokens bigint, "
    "target_loss double, background_loss double, loss_difference double"
)


@dataclass(frozen=True)
class NgramConfig:
    """Configuration shared by the target and background models.

    The vocabulary is all words that occur at least ``min_count`` times in the whole corpus; other
    words map to a single unknown token. Each order is smoothed with the next lower order as a
    Dirichlet prior of ``prior_weight`` tokens. Unigrams use add-one smoothing.
    """

    order: int = 2
    prior_weight: float = 2000.0
    min_count: int = 2

    def __post_init__(self):
        if not 1 <= self.order <= 3:
            raise ValueError("the order has to be 1, 2 or 3")


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Compute the mean loss per token, in nats, of each row's full ``text`` under both models.

    The lower ``loss_difference`` (target minus background), the more a document resembles the rows
    where ``is_target`` is true; null counts as false. Tokens are lowercased words split on ASCII
    whitespace, plus an end token. A document's own counts are excluded when scoring it
    (leave-one-out), so target documents get no advantage; counts from its duplicates remain.

    A null or empty text has only the end token. With no target documents, the two models are
    identical and all differences are zero. Each input row yields one output row, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    spark = docs.sparkSession
    in_target = F.coalesce(is_target, F.lit(False)).alias("in_target")
    texts = docs.select(F.col(DOC_ID).cast("long"), in_target, valid_utf8_text())
    with settings(spark, _SHUFFLE_CLEANUP_CONF), scratch(
        spark, "cross-entropy"
    ) as workspace:
        chunks, token_totals, vocab_size = _tokenize(texts, config.min_count, workspace)
        num_partitions = count_hash_partitions(spark, token_totals["background"])

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _count_chunk_ngrams(batch[i : i + 1], config, num_partitions)
                    for i in range(len(batch))
                )

        requests = chunks.mapInArrow(count_ngrams, _NGRAM_REQUEST_SCHEMA)
        ngram_totals = workspace.table(
            requests.groupBy(HASH_PARTITION).applyInArrow(
                _aggregate_ngram_counts, _NGRAM_REPLY_SCHEMA
            ),
            "sums",
        )
        scores = (
            chunks.groupBy("chunk")
            .cogroup(ngram_totals.groupBy("chunk"))
            .applyInArrow(
                lambda chunk, replies: _score_chunk(
                    chunk, replies, config, num_partitions, token_totals, vocab_size
                ),
                _SCORE_SCHEMA,
            )
        )
        return materialize(scores, "cross-entropy")


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _tokenize(
    texts: DataFrame, min_count: int, workspace: ScratchSpace
) -> tuple[DataFrame, dict, int]:
    """Return chunks with rare words as ``UNKNOWN``, per-model token totals and vocabulary size."""
    spark = texts.sparkSession
    with scratch(spark, "vocabulary") as vocab_workspace:
        target_lengths = F.zip_with(
            "lengths", "in_target", lambda n, in_target: n * in_target.cast("int")
        )
        chunks, token_totals = vocab_workspace.measured(
            _encode_chunks(texts),
            "chunks",
            target=F.sum(_array_sum(target_lengths)),
            background=F.sum(_array_sum(F.col("lengths"))),
        )
        num_partitions = count_hash_partitions(spark, token_totals["background"])

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _count_chunk_words(batch[i : i + 1], num_partitions)
                    for i in range(len(batch))
                )

        requests = chunks.select("chunk", "hashes", "tokens").mapInArrow(
            count_words, _WORD_COUNTS_SCHEMA
        )
        vocab_replies, vocab_metrics = vocab_workspace.measured(
            requests.groupBy(HASH_PARTITION).applyInArrow(
                lambda partition: _resolve_vocabulary(partition, min_count),
                _VOCAB_REPLY_SCHEMA,
            ),
            "known",
            size=F.sum("first_known"),
        )
        tokenized = (
            chunks.groupBy("chunk")
            .cogroup(vocab_replies.groupBy("chunk"))
            .applyInArrow(_replace_oov_words, chunks.schema)
        )
        return (
            workspace.table(tokenized, "chunks"),
            token_totals,
            vocab_metrics["size"] + FIRST_WORD - 1,
        )


def _encode_chunks(texts: DataFrame) -> DataFrame:
    """Encode texts as one row per chunk. Chunk ids are nondeterministic, so materialize before use.

    ``hashes`` holds the chunk's distinct word hashes in ascending order, which is also hash
    partition order. ``tokens`` holds indices into them, offset by ``FIRST_WORD``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _CHUNK_BYTES):
            word_hashes = words(utf8(pc.utf8_lower(batch[TEXT]))).hashes()
            codes, distinct_hashes = pd.factorize(word_hashes.values, sort=True)
            token_ids = (codes + FIRST_WORD).astype(np.int32)
            offsets = [0, len(batch)]
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(offsets, batch[DOC_ID]),
                    "in_target": pa.ListArray.from_arrays(offsets, batch["in_target"]),
                    "lengths": pa.ListArray.from_arrays(
                        offsets, word_hashes.lengths() + 1
                    ),
                    "hashes": [distinct_hashes.tobytes()],
                    "tokens": [
                        np.insert(token_ids, word_hashes.bounds[1:], END).tobytes()
                    ],
                }
            )

    chunks = texts.mapInArrow(encode, _CHUNK_SCHEMA)
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _decode_chunk(chunk: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, tokens = (chunk[name][0].as_buffer() for name in ("hashes", "tokens"))
    return np.frombuffer(hashes, np.uint64), np.frombuffer(tokens, np.int32)


def _count_chunk_words(chunk: pa.RecordBatch, num_partitions: int) -> pa.RecordBatch:
    """Return a chunk's distinct words and their counts, grouped by hash partition."""
    hashes, tokens = _decode_chunk(chunk)
    counts = np.bincount(tokens)[FIRST_WORD:].astype(np.int32)
    rows = pack_by_partition(
        assign_hash_partitions(hashes, num_partitions), word=hashes, times=counts
    )
    return rows.append_column("chunk", pa.repeat(chunk["chunk"][0], len(rows)))


def _resolve_vocabulary(asked: pa.Table, min_count: int) -> pa.Table:
    """Flag the in-vocabulary words in each row of a partition and count those first seen there."""
    hashes = entries(asked, "word")
    codes, _ = pd.factorize(hashes.values)
    in_vocab = (np.bincount(codes, entries(asked, "times").values) >= min_count)[codes]
    return pa.table(
        {
            HASH_PARTITION: asked[HASH_PARTITION],
            "chunk": asked["chunk"],
            "known": hashes.with_values(in_vocab).to_arrow(),
            "first_known": hashes.sums(in_vocab & ~pd.Index(codes).duplicated()),
        }
    )


def _replace_oov_words(chunk: pa.Table, replies: pa.Table) -> pa.Table:
    """Replace a chunk's out-of-vocabulary words with ``UNKNOWN`` and reindex the rest."""
    hashes, tokens = _decode_chunk(chunk)
    in_vocab = entries(replies.sort_by(HASH_PARTITION), "known").values
    token_ids = np.where(in_vocab, FIRST_WORD + np.cumsum(in_vocab) - 1, UNKNOWN)
    remapped = np.concatenate([np.arange(FIRST_WORD), token_ids]).astype(np.int32)[
        tokens
    ]
    updates = {"hashes": [hashes[in_vocab].tobytes()], "tokens": [remapped.tobytes()]}
    return pa.table(
        {name: updates.get(name, chunk[name]) for name in chunk.column_names}
    )


def _compute_ngram_keys(
    chunk: pa.Table | pa.RecordBatch, order: int
) -> tuple[Ragged, np.ndarray]:
    """Return each token's target flag and, per order, the key of the n-gram ending at that token.

    A key is a hash of the tokens. The end token of one document serves as the start token of the
    next, and an n-gram that would extend further back gets key 0.
    """
    lengths = entries(chunk, "lengths").values
    flags = pc.list_flatten(chunk["in_target"]).to_numpy(zero_copy_only=False)
    in_target = Ragged(np.repeat(flags, lengths), lengths_to_bounds(lengths))
    hashes, tokens = _decode_chunk(chunk)
    keys = [np.concatenate([np.arange(FIRST_WORD, dtype=np.uint64), hashes])[tokens]]
    for context_length in range(1, order):
        extended = mix64(mix64(np.roll(keys[-1], 1)) + keys[0])
        keys.append(np.where(in_target.positions() + 1 >= context_length, extended, 0))
    return in_target, np.stack(keys)


def _count_chunk_ngrams(
    chunk: pa.RecordBatch, config: NgramConfig, num_partitions: int
) -> pa.RecordBatch:
    """Return a chunk's n-gram counts, grouped by hash partition and sorted by key within each."""
    in_target, keys = _compute_ngram_keys(chunk, config.order)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    target_keys, target_counts = np.unique(
        keys[:, in_target.values], return_counts=True
    )
    target = np.zeros(len(distinct_keys), np.int32)
    background = counts.astype(np.int32)
    target[np.searchsorted(distinct_keys, target_keys)] = target_counts
    rows = pack_by_partition(
        assign_hash_partitions(mix64(distinct_keys), num_partitions),
        key=distinct_keys,
        target=target,
        background=background,
    )
    return rows.append_column("chunk", pa.repeat(chunk["chunk"][0], len(rows)))


def _aggregate_ngram_counts(asked: pa.Table) -> pa.Table:
    """Return corpus-wide counts for each row of a hash partition, aligned with the row's keys."""
    keys = entries(asked, "key")
    codes, _ = pd.factorize(keys.values)
    replies = asked.select([HASH_PARTITION, "chunk"])
    for model in _MODELS:
        ngram_totals = np.bincount(codes, entries(asked, model).values).astype(
            np.float32
        )
        replies = replies.append_column(
            model, keys.with_values(ngram_totals[codes]).to_arrow()
        )
    return replies


def _score_chunk(
    chunk: pa.Table,
    replies: pa.Table,
    config: NgramConfig,
    num_partitions: int,
    token_totals: dict,
    vocab_size: int,
) -> pa.Table:
    in_target, keys = _compute_ngram_keys(chunk, config.order)
    lengths = in_target.lengths()
    doc_indices = in_target.owners()
    runs = split_into_runs(np.sort(keys, axis=None))
    distinct_keys = runs.values[runs.bounds[:-1]]
    reply_keys = pd.Index(
        distinct_keys[
            np.argsort(
                assign_hash_partitions(mix64(distinct_keys), num_partitions),
                kind="stable",
            )
        ]
    )
    reply_indices = [reply_keys.get_indexer(order_keys) for order_keys in keys]
    doc_counts = [
        _count_occurrences(doc_indices * len(distinct_keys) + indices)
        for indices in reply_indices
    ]

    replies = replies.sort_by(HASH_PARTITION)
    losses = {}
    for model, in_model in zip(_MODELS, (in_target.values, True)):
        ngram_totals, scale = entries(replies, model).values, token_totals[
            "target"
        ] / max(token_totals[model], 1)
        counts = [
            scale * np.maximum(ngram_totals[indices] - in_model * doc_count, 0)
            for indices, doc_count in zip(reply_indices, doc_counts)
        ]
        leave_one_out_total = scale * (
            token_totals[model] - in_model * lengths[doc_indices]
        )
        probability = (counts[0] + 1) / (leave_one_out_total + vocab_size)
        for lower_order_count, count, key in zip(counts, counts[1:], keys[1:]):
            denominator = np.roll(lower_order_count, 1) + config.prior_weight
            # A first token's context is an end token; use its own document's leave-one-out count.
            denominator[in_target.bounds[:-1]] = (
                lower_order_count[in_target.bounds[1:] - 1] + config.prior_weight
            )
            smoothed = (count + config.prior_weight * probability) / denominator
            probability = np.where(key > 0, smoothed, probability)
        losses[f"{model}_loss"] = in_target.sums(-np.log(probability), float) / lengths

    return pa.table(
        {
            DOC_ID: pc.list_flatten(chunk["ids"]),
            "in_target": pc.list_flatten(chunk["in_target"]),
            "n_tokens": lengths,
            **losses,
            "loss_difference": losses["target_loss"] - losses["background_loss"],
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, how many times its value occurs in the array."""
    codes, _ = pd.factorize(values)
    return np.bincount(codes)[codes]
