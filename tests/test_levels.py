"""Tests for fuel level smoothing and lookups."""

from collections import ChainMap
from datetime import timedelta
from random import Random

import pytest

from tests import by_hand, odd_fleet
from tests.comparing import assert_same_rows, run_sql
from tests.frames import (
    parse_ts,
    create_df,
    create_readings_df,
    collect_sorted_rows,
    write_tables,
)
from ullage.analytics import curves, lookups
from ullage.functions.level import LevelModel
from ullage.operators.slicing import (
    DENSE_TANKS_SETTING,
    DensityProfile,
    measure_density,
)
from ullage.operators.smoothing import Decay, smooth_points, with_point_totals
from ullage.plans import requests
from ullage.schema import LEVEL_COL, TANK_COL, TIME_COL
from ullage.session import settings

SERIES = [
    (1, "2024-12-25 12:47:23", 4114),
    (1, "2025-01-07 00:00:00", 5836),
    (1, "2025-01-07 01:00:00", 477),
    (1, "2025-01-07 01:00:00", 4464),
    (1, "2025-01-07 23:59:59.999", 2561),
    (1, "2025-01-08 00:00:00", 65535),
]
EXPECTED_LEVELS = {
    "2024-12-25 12:47:23": 23.68,
    "2024-12-25 12:47:24": None,
    "2025-01-07 00:30:00": 38.01,
    "2025-01-07 01:00:00.500": 38.01,
    "2025-01-07 23:59:59.500": 40.0,
    "2025-01-08 00:00:00": 0.0,
    "2025-01-09 00:00:00": None,
    "9999-12-31 23:59:59": None,
}
EDGE_CASE_TANK_DAYS = by_hand.group_by_tank_day(odd_fleet.READINGS)


def test_duplicate_timestamps_share_level_and_smoothing_resets_at_midnight(spark):
    curve_df = curves.compute_level_curve(create_readings_df(spark, SERIES))
    assert [
        level for _, level in collect_sorted_rows(curve_df, TIME_COL, LEVEL_COL)
    ] == [23.68, 0, 38.01, 38.01, 40, 0]


@pytest.mark.parametrize(("target", "level"), EXPECTED_LEVELS.items())
def test_single_lookup_returns_exactly_one_response(spark, target, level):
    [response] = lookups.get_level_response(
        create_readings_df(spark, SERIES).drop(TANK_COL), target
    ).collect()
    assert response.fuel_level == pytest.approx(level or 0.0)
    assert response.message == ("No Valid Data Available" if level is None else None)


@pytest.mark.side_by_side
def test_batch_lookup_matches_single_lookups(spark):
    request_rows = [
        (request_id, 1, target, "2025-02-01")
        for request_id, target in enumerate(EXPECTED_LEVELS)
    ]
    audit_df = lookups.audit_matches(
        create_readings_df(spark, SERIES),
        create_df(spark, "level_requests", request_rows * 2),
    )
    assert collect_sorted_rows(audit_df, "request_id", LEVEL_COL) == list(
        enumerate(EXPECTED_LEVELS.values())
    )


@pytest.mark.parametrize("time_constant_s", [1, 36, 60, 75, 3600, 10**7])
@pytest.mark.side_by_side
def test_smoothing_matches_reference_across_time_constants(either, time_constant_s):
    expected = {
        (tank, ts): by_hand.exponential_weighted_mean(points, ts, time_constant_s)
        for (tank, _), points in EDGE_CASE_TANK_DAYS.items()
        for ts in points
    }
    assert _compute_smoothed_levels(either, Decay(time_constant_s)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("time_constant_s", [20, 86400, 10**8])
@pytest.mark.side_by_side
def test_smoothing_without_daily_reset_carries_state_across_gaps(
    tight, time_constant_s
):
    expected = {}
    for tank in {tank for tank, _ in EDGE_CASE_TANK_DAYS}:
        series = dict(
            ChainMap(
                *(
                    points
                    for key, points in EDGE_CASE_TANK_DAYS.items()
                    if key[0] == tank
                )
            )
        )
        expected |= {
            (tank, ts): by_hand.exponential_weighted_mean(series, ts, time_constant_s)
            for ts in series
        }
    actual = _compute_smoothed_levels(
        tight, Decay(time_constant_s, restart_daily=False)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("time_constant_s", [1, 3600])
def test_level_at_target_matches_reference(spark, time_constant_s):
    target = parse_ts("2025-01-07 13:23:23")
    expected = [
        (
            tank,
            matched_ts,
            round(
                by_hand.exponential_weighted_mean(points, matched_ts, time_constant_s),
                2,
            ),
        )
        for (tank, day), points in EDGE_CASE_TANK_DAYS.items()
        if day == target.date()
        and (matched_ts := min((ts for ts in points if ts >= target), default=None))
    ]
    readings_df = create_df(spark, "fuel_readings", odd_fleet.READINGS)
    actual_df = lookups.level_at(
        readings_df, target, LevelModel(time_constant_s=time_constant_s)
    )
    assert collect_sorted_rows(actual_df) == expected


@pytest.mark.side_by_side
def test_levels_round_half_to_even_regardless_of_time_of_day(spark):
    ts_by_tank = {
        tank: parse_ts("2025-01-07") + timedelta(seconds=215.7 * tank)
        for tank in range(400)
    }
    rows = [
        (*point, voltage)
        for point in ts_by_tank.items()
        for voltage in (998, 5836, 5836, 5836)
    ]
    requests_df = create_df(
        spark,
        "level_requests",
        [(n, n, "2025-01-07", "2025-02-01") for n in ts_by_tank],
    )
    readings_df = create_readings_df(spark, rows)
    for actual_df in (
        curves.compute_level_curve(readings_df),
        lookups.audit_matches(readings_df, requests_df),
        lookups.level_at(readings_df, "2025-01-07"),
    ):
        assert set(collect_sorted_rows(actual_df, LEVEL_COL)) == {(15.62,)}


@pytest.mark.side_by_side
def test_late_arriving_reading_changes_previous_response(spark):
    reading_rows = [
        (1, "2025-01-07 10:00", 477, "2025-01-07 10:00"),
        (1, "2025-01-07 10:00", 5836, "2025-01-09 00:00"),
    ]
    request_times = ["2025-01-07 09:59", "2025-01-07 10:00", "2025-01-09 00:00"]
    request_rows = [
        (request_id, 1, "2025-01-07 09:00", ts)
        for request_id, ts in enumerate(request_times)
    ]
    changes_df = lookups.compare_point_in_time_answers(
        create_df(spark, "fuel_readings", reading_rows),
        create_df(spark, "level_requests", request_rows),
    )
    assert collect_sorted_rows(changes_df) == [
        (0, None, 35, True),
        (1, 70, 35, True),
        (2, 35, 35, False),
    ]


@pytest.mark.side_by_side
def test_replay_of_bulk_loads_with_subsecond_readings_matches_sql(tight, tmp_path):
    rng = Random(5)
    start = parse_ts("2025-01-07 10:00")
    load_times = [parse_ts("2025-01-09") + timedelta(seconds=25 * i) for i in range(12)]

    def sample_timestamp():
        return start + timedelta(milliseconds=100 * rng.randrange(120))

    reading_rows = [
        (1, sample_timestamp(), rng.randrange(6000), rng.choice(load_times))
        for _ in range(400)
    ]
    request_rows = [
        (request_id, 1, sample_timestamp(), rng.choice(load_times))
        for request_id in range(150)
    ]
    data_dir = write_tables(
        tmp_path, {"fuel_readings": reading_rows, "level_requests": request_rows}
    )
    expected = run_sql(data_dir, requests.ANSWERS_CHANGED_BY_LATE_ROWS_SQL)
    assert_same_rows(requests.answers_changed_by_late_rows(tight, data_dir), expected)


def test_only_tanks_with_a_dense_day_are_sliced(spark, tight):
    assert (
        measure_density(create_df(spark, "fuel_readings", odd_fleet.READINGS))
        == DensityProfile()
    )
    dense_df = create_df(tight, "fuel_readings", odd_fleet.READINGS)
    assert measure_density(dense_df) == DensityProfile(
        (odd_fleet.HOT_TANK_ID,), flooded=True
    )
    deduplicated_df = dense_df.select(TANK_COL, TIME_COL).distinct()
    assert measure_density(deduplicated_df) == DensityProfile(
        (odd_fleet.HOT_TANK_ID,), flooded=False
    )
    assert measure_density(curves.as_single_series(dense_df)) == DensityProfile(
        all_dense=True
    )
    with settings(tight, {DENSE_TANKS_SETTING: "3, -7"}):
        assert measure_density(dense_df) == DensityProfile((3, -7))


def test_all_tanks_are_sliced_when_dense_tank_count_exceeds_limit(
    spark, tight, monkeypatch
):
    monkeypatch.setattr("ullage.operators.slicing.MAX_LISTED_TANKS", 0)
    assert measure_density(
        create_df(tight, "fuel_readings", odd_fleet.READINGS)
    ).all_dense
    assert _compute_smoothed_levels(tight, Decay(3600)) == pytest.approx(
        _compute_smoothed_levels(spark, Decay(3600))
    )


def _compute_smoothed_levels(spark, decay):
    readings_df = create_df(spark, "fuel_readings", odd_fleet.READINGS)
    smoothed_df = smooth_points(
        with_point_totals(readings_df, LevelModel().liters()), {LEVEL_COL: decay}
    )
    return {
        (tank, ts): level
        for tank, ts, level in collect_sorted_rows(
            smoothed_df, TANK_COL, TIME_COL, LEVEL_COL
        )
    }
