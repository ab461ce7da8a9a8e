"""Unit tests for the operators, using plain joins and loops as reference implementations."""

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan
from tests.frames import create_df, collect_sorted_rows
from ullage.operators.batches import map_groups, take_rows
from ullage.operators.joins import attach, fits_broadcast
from ullage.operators.ranges import find_first_at_least, sums_up_to
from ullage.operators.ranks import exact_percentiles
from ullage.session import settings

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@st.composite
def values_and_ranges(draw):
    values = draw(st.lists(st.integers(-5, 5), max_size=40))
    indices = st.integers(0, len(values))
    ranges = draw(st.lists(st.tuples(indices, indices, st.integers(-6, 6)), min_size=1))
    return np.array(values, int), [
        (min(a, b), max(a, b), threshold) for a, b, threshold in ranges
    ]


@given(values_and_ranges())
def test_find_first_at_least_matches_linear_scan(case):
    values, ranges = case
    expected = [
        next((i for i in range(a, b) if values[i] >= threshold), b)
        for a, b, threshold in ranges
    ]
    assert find_first_at_least(values, *np.transpose(ranges)).tolist() == expected


@given(values_and_ranges())
def test_sums_up_to_matches_linear_scan(case):
    keys, ranges = case
    weights = 2.0 ** np.arange(len(keys))
    expected = [
        weights[a:b][keys[a:b] <= threshold].sum() for a, b, threshold in ranges
    ]
    assert (
        sums_up_to(keys, weights[:, None], *np.transpose(ranges))[:, 0].tolist()
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_attach_matches_plain_join(either, how):
    df, lookup = _create_skewed_join_inputs(either)
    actual = attach(df, lookup, ["key"], how, where=F.col("id") > F.col("fact"))
    renamed_lookup = lookup.withColumnRenamed("key", "other")
    expected = df.join(renamed_lookup, F.expr("key = other and id > fact"), how).drop(
        "other"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_skewed_key_matches_lookup_with_narrower_key_type(tight):
    df = tight.range(800, numPartitions=8).select(F.lit(1).cast("bigint").alias("key"))
    lookup = tight.range(100).select(F.col("id").cast("int").alias("key"))
    assert attach(df, lookup, ["key"], "semi").count() == 800


def test_skewed_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    tight,
):
    with settings(tight, NO_BROADCAST_NO_AQE_CONF):
        joined = attach(*_create_skewed_join_inputs(tight), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert "SortMergeJoin" in get_physical_plan(joined)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_only_small_fixed_width_tables_can_be_broadcast(tight):
    assert fits_broadcast(tight.range(5))
    assert not fits_broadcast(tight.range(500))
    assert not fits_broadcast(tight.range(5).withColumn("note", F.lit("of any length")))


def test_exact_percentiles_match_sort_based_reference(spark):
    rng = Random(1)
    groups = {
        1: [rng.uniform(-9000, 90_000) for _ in range(333)],
        2: [rng.choice([-0.5, 0.0, 0.25, 4095.999, 4096.0]) for _ in range(200)],
        3: [7.5],
    }
    df = create_df(
        spark, "key int, x double", ((k, x) for k, xs in groups.items() for x in xs)
    )
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert collect_sorted_rows(exact_percentiles(df, "key", "x", percentiles)) == [
        (
            key,
            *(
                sorted(xs)[math.ceil(len(xs) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, xs in groups.items()
    ]


def test_map_groups_passes_complete_sorted_groups_across_arrow_batch_boundaries(tight):
    sizes = [1, 15, 16, 17, 1, 1, 50, 32, 2] * 5
    rows = [(key, size - i) for key, size in enumerate(sizes) for i in range(size)]

    def get_last_row_and_size(columns, bounds):
        return {**take_rows(columns, bounds[1:] - 1), "size": np.diff(bounds)}

    df = create_df(tight, "key int, x int", rows)
    actual = map_groups(
        df, ["key"], ["x"], get_last_row_and_size, "key int, x int, size bigint"
    )
    assert collect_sorted_rows(actual) == [
        (key, size, size) for key, size in enumerate(sizes)
    ]


def _create_skewed_join_inputs(spark):
    key = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 7 > 0, F.col("id") % 150)
    df = spark.range(0, 1000, 1, 32).withColumn("key", key)
    return df, spark.range(100).select(
        F.col("id").alias("key"), F.col("id").alias("fact")
    )
