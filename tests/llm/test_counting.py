"""Test distributed feature counts against a local, single-batch count."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, generate_text
from ullage.llm.counting import count_features
from ullage.llm.texts import to_buckets, utf8, words

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("partitions", [8, 40])
def test_counts_are_independent_of_shuffle_partitions(spark, partitions):
    def featurize(texts):
        return [to_buckets(words(utf8(texts)).hashes(), 8)]

    session = spark.newSession()
    texts = [None, *(generate_text(n, n) for n in range(90))]
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    docs = create_documents_df(session, enumerate(texts))
    counts = count_features(docs, F.col("doc_id") % 2, 3, featurize, 8)
    for label in (0, 1):
        [features] = featurize(pa.array(texts[label::2]))
        assert np.array_equal(
            counts[label], np.bincount(features.values, minlength=256)
        )
    assert not counts[2].any()
