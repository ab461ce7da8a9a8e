"""Test filters and reductions with no SQL equivalent against their mathematical definitions."""

from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tests import by_hand, odd_fleet
from tests.comparing import assert_same_rows
from tests.frames import parse_ts, create_readings_df, collect_sorted_rows
from tests.watching import results_of
from ullage.analytics import filters, reduction
from ullage.operators import batches, thinning, total_variation
from ullage.plans import signals
from ullage.schema import READING_COLUMNS, TIME_COL

EDGE_CASE_TANK_DAYS = by_hand.group_by_tank_day(odd_fleet.READINGS)


@pytest.mark.side_by_side
def test_kalman_smoother_matches_least_squares_solution(either, odd_dir):
    actual = _collect_by_tank_time(signals.kalman_smoothed_history(either, odd_dir))
    expected = {}
    for (tank, _), points in EDGE_CASE_TANK_DAYS.items():
        gaps_s = np.array([(b - a).total_seconds() for a, b in pairwise(points)])
        diff_matrix = (
            np.diff(np.eye(len(points)), axis=0) / np.sqrt(0.01 * gaps_s)[:, None]
        )
        normal_matrix = (
            np.diag([len(values) / 4 for values in points.values()])
            + diff_matrix.T @ diff_matrix
        )
        solution = np.linalg.solve(
            normal_matrix, [sum(values) / 4 for values in points.values()]
        )
        expected |= {(tank, ts): x for ts, x in zip(points, solution, strict=True)}
    assert actual == pytest.approx(expected, abs=1e-7)


@pytest.mark.side_by_side
def test_step_preserving_levels_satisfy_optimality_conditions(either, odd_dir):
    """The cumulative residual is bounded by the penalty and reaches it wherever x changes."""
    actual = _collect_by_tank_time(signals.step_preserving_level(either, odd_dir))
    assert len(actual) == sum(map(len, EDGE_CASE_TANK_DAYS.values()))
    for (tank, _), points in EDGE_CASE_TANK_DAYS.items():
        x = np.array([actual[tank, ts] for ts in points])
        cumulative_residual = np.cumsum(
            x * list(map(len, points.values())) - list(map(sum, points.values()))
        )
        is_step = np.abs(np.diff(x)) > 1e-8
        assert cumulative_residual[-1] == pytest.approx(0, abs=1e-6)
        assert np.abs(cumulative_residual).max() <= 5 + 1e-6
        assert cumulative_residual[:-1][is_step] == pytest.approx(
            5 * np.sign(np.diff(x))[is_step]
        )


@pytest.mark.side_by_side
def test_simplified_curves_match_recursive_reference(either, odd_dir):
    expected = []
    for (tank, _), points in EDGE_CASE_TANK_DAYS.items():
        curve = list(by_hand.levels(points).items())
        expected += [
            (tank, *point)
            for point in {curve[0], *_simplify_curve_interior(curve), curve[-1]}
        ]
    assert collect_sorted_rows(signals.simplify_day_curve(either, odd_dir)) == sorted(
        expected
    )


@pytest.mark.side_by_side
def test_deadband_compresses_slow_ramp_across_slices_and_arrow_batches(either):
    start = parse_ts("2025-01-07 00:00")
    ramp = [
        (1, start + timedelta(seconds=30 * i), 1000 + min(i, 300)) for i in range(600)
    ]
    compressed_df = reduction.deadband_readings(create_readings_df(either, ramp))
    run_boundaries = [0, 101, 202, 322, 442, 562, 600]
    assert collect_sorted_rows(compressed_df) == [
        (*ramp[a], b - a) for a, b in pairwise(run_boundaries)
    ]
    assert collect_sorted_rows(
        reduction.deadband_readings(compressed_df), *READING_COLUMNS
    ) == collect_sorted_rows(compressed_df, *READING_COLUMNS)


@pytest.mark.parametrize("noise", [0, 30])
@pytest.mark.parametrize(
    ("reduce", "module", "grouping"),
    [
        (reduction.deadband_readings, thinning, "thin_groups"),
        (filters.step_preserving, total_variation, "map_groups"),
    ],
)
def test_dense_day_with_stable_level_is_split_into_small_groups(
    spark, tight, reduce, module, grouping, noise
):
    rows = _make_dense_day(
        3000 + np.random.default_rng(1).integers(-noise, noise + 1, 43_200)
    )

    def get_max_group_size(_, df, keys, *args):
        return max(row["count"] for row in df.groupBy(*keys).count().collect())

    with results_of(module, grouping, get_max_group_size) as max_group_sizes:
        sliced_df = reduce(create_readings_df(tight, rows))
    assert max(max_group_sizes) < len(rows) / 8
    assert_same_rows(sliced_df, reduce(create_readings_df(spark, rows)))


@pytest.mark.parametrize(
    "reduce", [reduction.deadband_readings, reduction.simplified_curve]
)
def test_dense_day_with_slow_drain_is_split_into_small_groups(spark, tight, reduce):
    noise = np.random.default_rng(3).integers(-20, 21, 43_200)
    rows = _make_dense_day(600 + np.arange(43_200) / 2 + noise)[:5400]

    def get_max_group_size(_, df, keys, order):
        group_counts = (
            df.groupBy(*keys).count().collect() if TIME_COL in df.columns else []
        )
        return max((row["count"] for row in group_counts), default=0)

    with results_of(batches, "_in_groups", get_max_group_size) as max_group_sizes:
        sliced_df = reduce(create_readings_df(tight, rows))
    assert 0 < max(max_group_sizes) < len(rows) / 8
    assert_same_rows(sliced_df, reduce(create_readings_df(spark, rows)))


@pytest.mark.parametrize(
    "reduce",
    [reduction.deadband_readings, reduction.simplified_curve, filters.step_preserving],
)
@pytest.mark.side_by_side
def test_sliced_results_match_unsliced_with_drift_plateaus_and_jumps(
    spark, tight, reduce
):
    rng, rows = np.random.default_rng(2), []
    for tank in range(12):
        drift = np.repeat(rng.choice([0, 0, 0.1, -0.5], 20), 150)
        jumps = 150 * (rng.random(3000) < 0.001)
        noise = rng.uniform(-6, 6, 3000) * tank
        voltages = 3000 + (drift + jumps).cumsum() + noise
        rows += [
            (tank, *row[1:]) for row in _make_dense_day(voltages) if rng.random() < 0.7
        ]
    assert_same_rows(
        reduce(create_readings_df(tight, rows)), reduce(create_readings_df(spark, rows))
    )


def test_despike_replaces_spikes_and_preserves_step_changes(spark):
    voltages = [1000, 1002, 65535, 1004, 1006, 1008, 1010, 3000, 3002, 3004, 3006]
    rows = [
        (1, f"2025-01-07 10:{minute:02d}", voltage)
        for minute, voltage in enumerate(voltages)
    ]
    spikes_df = filters.despike(create_readings_df(spark, rows)).where("is_spike")
    assert collect_sorted_rows(spikes_df, "analog_in1", "clean_analog") == [
        (65535, 1005.0)
    ]


def test_filters_reject_non_positive_parameters(spark):
    with pytest.raises(ValueError, match="positive"):
        filters.kalman_filter(create_readings_df(spark, []), sensor_noise=0)
    with pytest.raises(ValueError, match="positive"):
        filters.step_preserving(create_readings_df(spark, []), penalty=0)


def _make_dense_day(voltages):
    interval = timedelta(days=1) / len(voltages)
    return [
        (1, parse_ts("2025-01-07") + i * interval, int(v))
        for i, v in enumerate(voltages)
    ]


def _collect_by_tank_time(df):
    return {(tank, ts): value for tank, ts, value in df.collect()}


def _simplify_curve_interior(curve):
    if len(curve) < 3:
        return []
    x = [(ts - curve[0][0]) // timedelta(microseconds=1) for ts, _ in curve]
    y = [Fraction(str(level)) for _, level in curve]
    distances = [
        abs(b - y[0] - (y[-1] - y[0]) * a / x[-1]) for a, b in zip(x, y, strict=True)
    ]
    farthest_idx = distances.index(max(distances))
    if distances[farthest_idx] <= 0.5:
        return []
    left = curve[: farthest_idx + 1]
    right = curve[farthest_idx:]
    return [
        *_simplify_curve_interior(left),
        curve[farthest_idx],
        *_simplify_curve_interior(right),
    ]
