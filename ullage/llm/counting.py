"""Count hashed features across a corpus into fixed-size arrays."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import TEXT, valid_utf8_text
from ullage.llm.groups import get_shuffle_partitions
from ullage.llm.lots import entries
from ullage.llm.texts import Ragged, slice_batches

Featurizer = Callable[[pa.Array], Iterable[Ragged]]

_NUM_STRIPES = 16
_STRIPE_SCHEMA = "label int, stripe int, counts array<bigint>"


def count_features(
    docs: DataFrame, label: Column, num_labels: int, featurize: Featurizer, bits: int
) -> np.ndarray:
    """Count the occurrences of each of ``2 ** bits`` features per zero-based label.

    Each task accumulates one count array per label. The arrays are summed in stripes across the
    cluster, so the driver collects only the final counts, regardless of corpus size. With at least
    two shuffle partitions per stripe, a salted pre-aggregation spreads each stripe across tasks.
    """
    num_features = 2**bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(num_features, np.int64))
        for batch in slice_batches(batches):
            row_labels = batch["label"].to_numpy()
            for label_id in np.unique(row_labels):
                for features in featurize(batch[TEXT].filter(row_labels == label_id)):
                    counts_by_label[label_id] += np.bincount(
                        features.values, minlength=num_features
                    )
        for label_id, feature_counts in counts_by_label.items():
            for stripe, counts in enumerate(np.split(feature_counts, _NUM_STRIPES)):
                yield _make_stripe_row(label_id, stripe, counts)

    def to_count_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return entries(rows, "counts").values.reshape(-1, num_features // _NUM_STRIPES)

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(to_count_matrix(batch).sum(axis=0) for batch in batches)
        yield _make_stripe_row(key[0].as_py(), key[1].as_py(), counts)

    texts = docs.select(label.cast("int").alias("label"), valid_utf8_text())
    partial_counts = texts.mapInArrow(count_partition, _STRIPE_SCHEMA)
    num_salts = get_shuffle_partitions(docs.sparkSession) // _NUM_STRIPES
    if num_salts > 1:
        salted = partial_counts.withColumn("sharer", F.spark_partition_id() % num_salts)
        partial_counts = salted.groupBy("label", "stripe", "sharer").applyInArrow(
            sum_stripe, _STRIPE_SCHEMA
        )
    totals = (
        partial_counts.groupBy("label", "stripe")
        .applyInArrow(sum_stripe, _STRIPE_SCHEMA)
        .toArrow()
    )
    result = np.zeros(
        (num_labels, _NUM_STRIPES, num_features // _NUM_STRIPES), np.int64
    )
    result[totals["label"].to_numpy(), totals["stripe"].to_numpy()] = to_count_matrix(
        totals
    )
    return result.reshape(num_labels, num_features)


def _make_stripe_row(label: int, stripe: int, counts: np.ndarray) -> pa.RecordBatch:
    keys = {"label": np.int32([label]), "stripe": np.int32([stripe])}
    return pa.record_batch({**keys, "counts": pa.array([counts])})
