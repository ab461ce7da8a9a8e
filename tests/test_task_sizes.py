"""Per-task row counts and memory usage stay bounded as the fleet grows."""

import tracemalloc
from datetime import timedelta

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.frames import parse_ts, create_df, create_readings_df, write_tables
from tests.watching import results_of, get_shuffle_metrics
from ullage.analytics.grids import build_quarter_hour_summary
from ullage.models import adaptive
from ullage.operators import kalman
from ullage.operators.asof import TARGET, evaluate_at_candidates, match_nearest
from ullage.operators.slicing import (
    MAX_GROUP_ROWS_SETTING,
    DensityProfile,
    measure_density,
)
from ullage.operators.tasks import ROWS_PER_TASK_SETTING, estimate_partition_count
from ullage.plans.catalog import QUERIES
from ullage.schema import TANK_COL, VOLTAGE_COL
from ullage.sources.datasets import load

ROWS_PER_TASK = 500
START = parse_ts("2025-01-07")
NORMAL_READINGS = [
    (
        tank,
        START + timedelta(seconds=432 * i),
        5800 if i > 780 else 900 + 5 * i + i * tank % 40,
    )
    for tank in range(1, 13)
    for i in range(800)
]
HOT_TANK_READINGS = [
    (0, START + timedelta(seconds=7 * i), 2000 + i + i * i % 30) for i in range(1500)
]
REQUEST_TARGETS = [
    (tank, time + timedelta(seconds=tank % 2))
    for tank, time, _ in (NORMAL_READINGS + HOT_TANK_READINGS)[::90]
]


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    tables = {
        "fuel_readings": [
            (*reading, START) for reading in NORMAL_READINGS + HOT_TANK_READINGS
        ],
        "level_requests": [
            (i, *target, START) for i, target in enumerate(REQUEST_TARGETS)
        ],
        "dip_checks": [
            (i, *target, None, 20.0 + i % 30)
            for i, target in enumerate(REQUEST_TARGETS)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("fleet"), tables)


def _create_small_task_session(spark, partitions=2, max_group_rows=1000):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    session.conf.set(MAX_GROUP_ROWS_SETTING, max_group_rows)
    return session


def _max_rows_per_task(df):
    return max(
        num_rows / num_partitions
        for num_rows, num_partitions in get_shuffle_metrics(df)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensor_runs",
        "last_known_level",
        "tune_time_constant",
        "deadband_compress",
        "answer_level_requests",
        "request_match_audit",
        "level_error_against_dips",
        "tune_kalman_noise",
        "approx_levels_from_summary",
        "detect_abnormal_tank_days",
        "level_without_reset",
        "despike_readings",
        "chart_downsample",
        "low_fuel_episodes",
        "level_time_constant_sweep",
        "level_hourly_grid",
        "adaptive_level_filter",
        "kalman_level",
        "kalman_smoothed_history",
        "step_preserving_level",
    ],
)
def test_query_respects_rows_per_task_without_changing_results(spark, fleet_dir, name):
    result = QUERIES[name](_create_small_task_session(spark), fleet_dir)
    assert_same_rows(result, QUERIES[name](spark, fleet_dir))
    assert _max_rows_per_task(result) <= ROWS_PER_TASK


def test_partition_counts_are_estimated_separately_for_dense_and_other_tanks(
    spark, fleet_dir
):
    session = _create_small_task_session(spark)
    dense_count, other_count = (
        estimate_partition_count(session, len(rows))
        for rows in (HOT_TANK_READINGS, NORMAL_READINGS)
    )
    expected = DensityProfile(
        (0,), flooded=False, dense_partitions=dense_count, other_partitions=other_count
    )
    assert measure_density(load(session, fleet_dir, "fuel_readings")) == expected


@pytest.mark.side_by_side
def test_lookup_shuffles_readings_once_with_high_shuffle_partition_setting(
    spark, fleet_dir
):
    session = _create_small_task_session(
        spark, partitions=200, max_group_rows=len(HOT_TANK_READINGS) * 2
    )
    result = QUERIES["tune_time_constant"](session, fleet_dir)
    result.collect()
    partition_counts = [
        partitions
        for rows, partitions in get_shuffle_metrics(result)
        if rows > len(HOT_TANK_READINGS)
    ]
    assert partition_counts == [
        estimate_partition_count(
            session, len(NORMAL_READINGS + HOT_TANK_READINGS + REQUEST_TARGETS)
        )
    ]


@pytest.mark.side_by_side
def test_skew_in_one_tank_does_not_shuffle_other_tanks_twice(spark, fleet_dir):
    result = QUERIES["answer_level_requests"](
        _create_small_task_session(spark, 4, max_group_rows=300), fleet_dir
    )
    assert_same_rows(result, QUERIES["answer_level_requests"](spark, fleet_dir))
    assert (
        sum(
            num_rows >= len(NORMAL_READINGS)
            for num_rows, _ in get_shuffle_metrics(result)
        )
        == 1
    )
    assert _max_rows_per_task(result) <= ROWS_PER_TASK


def test_tuning_twelve_settings_uses_less_than_twice_single_filter_memory(
    spark, fleet_dir
):
    num_rows = 50_000
    day_columns = {
        name: np.ones(num_rows) for name in (TANK_COL, "liters", "noise", "drift")
    }
    day_columns["drift"][0] = np.nan

    def measure_peak_bytes(name):
        with results_of(kalman, "map_groups", lambda _, *args: args[3]) as group_funcs:
            QUERIES[name](spark, fleet_dir)
        tracemalloc.start()
        try:
            group_funcs[0](day_columns, np.array([0, num_rows]))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes("tune_kalman_noise") < 2 * measure_peak_bytes(
        "kalman_level"
    )


@pytest.mark.side_by_side
def test_quarter_hour_summary_respects_rows_per_task(spark, fleet_dir):
    summary = build_quarter_hour_summary(
        load(_create_small_task_session(spark), fleet_dir, "fuel_readings")
    )
    assert_same_rows(
        summary, build_quarter_hour_summary(load(spark, fleet_dir, "fuel_readings"))
    )
    assert _max_rows_per_task(summary) <= ROWS_PER_TASK


def test_adaptive_filter_shuffles_only_candidate_matches_for_dip_checks(
    spark, fleet_dir
):
    with results_of(
        adaptive, "match_nearest", lambda _, *args: args[1].count()
    ) as row_counts:
        QUERIES["adaptive_level_filter"](spark, fleet_dir)
    tank_days = {
        (tank, time.date()) for tank, time, _ in NORMAL_READINGS + HOT_TANK_READINGS
    }
    assert (
        len(REQUEST_TARGETS) <= row_counts[0] <= len(REQUEST_TARGETS) + len(tank_days)
    )


@pytest.mark.side_by_side
def test_backward_asof_join_on_candidates_matches_join_on_all_points(spark):
    points = create_readings_df(spark, NORMAL_READINGS + HOT_TANK_READINGS)
    density = DensityProfile((0,), flooded=False)
    boundary_targets = [
        (tank, START + timedelta(minutes=5 * i))
        for tank in (0, 1)
        for i in range(-1, 50)
    ]
    target_rows = [
        *REQUEST_TARGETS,
        *REQUEST_TARGETS,
        *boundary_targets,
        (None, START),
        (1, None),
    ]
    targets = create_df(
        spark, f"{TANK_COL} bigint, {TARGET} timestamp_ntz", target_rows
    )
    candidates = evaluate_at_candidates(targets, points, density, lambda df, _: df)
    actual, expected = (
        match_nearest(
            targets, df, [VOLTAGE_COL], forward=False, same_day=True, density=density
        )
        for df in (candidates, points)
    )
    assert_same_rows(actual, expected)
