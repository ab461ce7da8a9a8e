"""Test model fits against closed-form solutions and predictions against held-out or synthetic data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand, odd_fleet
from tests.comparing import assert_same_rows, run_sql
from tests.frames import parse_ts, create_df, create_readings_df, collect_sorted_rows
from ullage.analytics.lookups import look_up_levels
from ullage.analytics.sensors import filter_plausible_checks
from ullage.analytics.tank_curves import compute_tank_curve_levels
from ullage.models import (
    adaptive,
    anomalies,
    calibration,
    estimator,
    forecasts,
    profiles,
)
from ullage.operators.asof import TARGET, match_nearest
from ullage.plans import fuel, learning
from ullage.schema import DATE_COL, TANK_COL, TIME_COL
from ullage.sources.datasets import load

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_fitted_knots_match_penalised_least_squares_solution(spark, odd_dir):
    valid_checks = defaultdict(list)
    for _, tank, _, voltage, liters in odd_fleet.DIP_CHECKS:
        if None not in (voltage, liters) and 0 <= liters <= 100:
            valid_checks[tank].append((voltage, liters))

    actual = collect_sorted_rows(learning.fit_tank_knots(spark, odd_dir))
    assert [row[:2] for row in actual] == sorted(
        (tank, len(c)) for tank, c in valid_checks.items()
    )
    for tank, _, *knots in actual:
        voltages, liters = np.transpose(valid_checks[tank])
        basis = np.array(
            [
                np.interp(voltages, [477, 2561, 4464, 5836], one_hot)
                for one_hot in np.eye(4)
            ]
        )
        rhs = basis @ liters + 0.1 * np.array([70, 40, 20, 0])
        expected = np.linalg.solve(basis @ basis.T + 0.1 * np.eye(4), rhs)
        assert knots == pytest.approx(expected, abs=0.00051)


def test_calibration_can_use_fitted_knots(spark):
    checks = [(i, 1, None, 2561, 45.0) for i in range(1000)]
    knots = calibration.fit_knots(create_df(spark, "dip_checks", checks))
    tanks = create_df(spark, "tanks", [(1, None, 1, None, None)])
    levels = compute_tank_curve_levels(
        create_readings_df(spark, [(1, "2025-01-07", 2561)]), tanks, knots
    )
    assert collect_sorted_rows(levels, "own_curve", "liters") == [
        (True, pytest.approx(45, abs=0.002))
    ]


def test_estimator_outperforms_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    table_names = ("fuel_readings", "dip_checks", "tanks", "calibration_knots")
    readings, checks, tanks, knots = (
        load(spark, sample_dir, name) for name in table_names
    )
    measured = dict(collect_sorted_rows(checks, "check_id", "measured_liters"))
    estimates = learning.learn_level_estimator(
        spark, sample_dir, str(tmp_path / "errors")
    )
    rows = estimates.collect()
    baseline_error, model_error = (
        median(abs(row[i] - measured[row[0]]) for row in rows) for i in (1, 2)
    )
    assert len(rows) >= 200
    assert model_error <= 0.8 * baseline_error
    expected = {
        "checks": len(rows),
        "estimate_error": model_error,
        "baseline_error": baseline_error,
    }
    for errors in (
        spark.read.parquet(str(tmp_path / "errors")),
        learning.level_estimator_errors(spark, sample_dir),
    ):
        assert errors.first().asDict() == pytest.approx(expected, abs=0.001)

    cutoff = learning.FIRST_HELD_OUT_CHECK
    is_held_out = F.to_date("checked_at") >= cutoff
    masked_checks = checks.withColumns(
        {
            name: F.when(is_held_out & F.col(name).between(0, max_value), 1).otherwise(
                F.col(name)
            )
            for name, max_value in (("measured_liters", 100), ("analog_in1", 65535))
        }
    )
    masked_estimates = estimator.estimate_held_out(
        readings, masked_checks, tanks, knots, cutoff
    )
    assert_same_rows(masked_estimates.drop("measured_liters"), estimates)


def test_forecast_outperforms_mean_baseline_without_data_leakage(spark, sample_dir):
    first_day = date.fromisoformat(learning.FIRST_FORECAST_DAY)
    history, observed = defaultdict(list), {}
    for row in run_sql(sample_dir, fuel.DAILY_CONSUMPTION_SQL).to_pylist():
        if row[DATE_COL] < first_day:
            history[row[TANK_COL]].append(row["consumed_liters"])
        else:
            observed[row[TANK_COL], row[DATE_COL]] = row["consumed_liters"]

    forecast = learning.forecast_daily_consumption(spark, sample_dir)
    predicted = {(tank, day): liters for tank, day, liters in forecast.collect()}
    assert set(predicted) == {
        (tank, first_day + timedelta(i)) for tank in history for i in range(7)
    }
    assert min(predicted.values()) >= 0
    eval_keys = predicted.keys() & observed.keys()
    forecast_mae = fmean(abs(predicted[key] - observed[key]) for key in eval_keys)
    baseline_mae = fmean(
        abs(fmean(history[key[0]]) - observed[key]) for key in eval_keys
    )
    assert forecast_mae <= 0.95 * baseline_mae

    [metrics] = collect_sorted_rows(
        learning.consumption_forecast_errors(spark, sample_dir)
    )
    assert metrics == pytest.approx(
        (len(eval_keys), forecast_mae, baseline_mae), abs=0.01
    )
    train_readings = load(spark, sample_dir, "fuel_readings").where(
        F.to_date(TIME_COL) < str(first_day)
    )
    assert_same_rows(
        forecasts.forecast_consumption(train_readings, first_day).drop("mean_liters"),
        forecast,
    )


def test_each_tank_is_assigned_to_nearest_centroid(spark, sample_dir):
    times = (
        load(spark, sample_dir, "fuel_readings").select(TANK_COL, TIME_COL).distinct()
    )
    hourly_profiles = defaultdict(lambda: np.zeros(24))
    for tank, hour, count in (
        times.groupBy(TANK_COL, F.hour(TIME_COL)).count().collect()
    ):
        hourly_profiles[tank][hour] = count
    hourly_profiles = {
        tank: counts / counts.sum() for tank, counts in hourly_profiles.items()
    }

    actual = collect_sorted_rows(learning.cluster_usage_profiles(spark, sample_dir))
    assert [row[0] for row in actual] == sorted(hourly_profiles)
    assert {row[2] for row in actual} == {0, 1, 2, 3}
    centroids = [
        np.mean([hourly_profiles[row[0]] for row in actual if row[2] == i], axis=0)
        for i in range(4)
    ]
    for tank, peak_hour, cluster, distance in actual:
        distances = np.linalg.norm(centroids - hourly_profiles[tank], axis=1)
        assert (peak_hour, cluster) == (
            hourly_profiles[tank].argmax(),
            distances.argmin(),
        )
        assert distance == pytest.approx(distances[cluster])


def test_identical_profiles_share_cluster_with_fewer_distinct_profiles_than_clusters(
    spark,
):
    rows = [(tank, f"2025-01-07 0{tank % 2}:00", 1000) for tank in range(6)]
    actual = collect_sorted_rows(
        profiles.cluster_profiles(create_readings_df(spark, rows)),
        "peak_hour",
        "group_no",
    )
    assert sorted(Counter(actual).values()) == [3, 3]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query",
    [
        learning.learn_level_estimator,
        learning.forecast_daily_consumption,
        learning.adaptive_level_filter,
        learning.detect_abnormal_tank_days,
    ],
)
def test_splitting_skewed_tank_does_not_change_model_output(
    spark, tight, odd_dir, query
):
    assert_same_rows(query(tight, odd_dir), query(spark, odd_dir))


def test_adaptive_filter_detects_regimes_and_outperforms_baseline(spark):
    samples = [point for day in range(1, 5) for point in _simulate_working_day(day)]
    readings = [
        (1, time, _liters_to_voltage(sensor_liters))
        for time, _, _, sensor_liters in samples
    ]
    checks = [
        (i, 1, time, None, liters)
        for i, (time, _, liters, _) in enumerate(samples[::9])
    ]
    result = adaptive.adaptive_filter(
        create_readings_df(spark, readings), create_df(spark, "dip_checks", checks)
    )
    _, regimes, filtered = zip(
        *collect_sorted_rows(result.levels, TIME_COL, "regime", "filtered_liters"),
        strict=True,
    )

    _, true_regimes, true_liters, _ = map(np.array, zip(*samples, strict=True))
    days = by_hand.group_by_tank_day(readings).values()
    baseline = [level for points in days for level in by_hand.levels(points).values()]
    assert np.mean(true_regimes == regimes) > 0.9
    assert np.array_equal(
        true_regimes == "refuelling", np.array(regimes) == "refuelling"
    )
    assert (
        np.abs(filtered - true_liters).mean()
        < 0.3 * np.abs(baseline - true_liters).mean()
    )


def test_adaptive_filter_outperforms_baseline_on_held_out_checks(spark, sample_dir):
    readings = load(spark, sample_dir, "fuel_readings")
    checks = filter_plausible_checks(
        load(spark, sample_dir, "dip_checks"), "checked_at"
    )
    is_held_out = F.to_date("checked_at") >= learning.FIRST_HELD_OUT_CHECK
    levels = adaptive.adaptive_filter(readings, checks.where(~is_held_out)).levels

    targets = checks.where(is_held_out).withColumnRenamed("checked_at", TARGET)
    estimates = match_nearest(
        targets, levels, ["corrected_liters"], forward=False, same_day=True
    )
    baseline = look_up_levels(readings, targets, forward=False)

    def median_absolute_error(df, column):
        return df.agg(
            F.median(F.abs(F.col(column) - F.col("measured_liters")))
        ).first()[0]

    assert median_absolute_error(
        estimates, "corrected_liters"
    ) <= 0.8 * median_absolute_error(baseline, "fuel_level")


def test_injected_faults_are_detected_and_classified(spark):
    faults = {5: "stuck", 9: "leak", 13: "theft", 17: "erratic"}
    samples = [
        point
        for day in range(1, 21)
        for point in _simulate_working_day(day, faults.get(day))
    ]
    readings = create_readings_df(
        spark,
        [
            (1, time, _liters_to_voltage(sensor_liters))
            for time, _, _, sensor_liters in samples
        ],
    )
    actual = collect_sorted_rows(
        anomalies.score_tank_days(readings).where("abnormal"), DATE_COL, "suspicion"
    )
    assert [(day.day, suspected_cause) for day, suspected_cause in actual] == [
        (5, "failing_sensor"),
        (9, "slow_leak"),
        (13, "tampering"),
        (17, "failing_sensor"),
    ]


def test_regimes_match_ignition_log(spark, sample_dir):
    periods = spark.read.parquet(f"{sample_dir}/engine_periods.parquet")
    joined = learning.adaptive_level_filter(spark, sample_dir).join(periods, TANK_COL)
    joined = joined.where(f"{TIME_COL} >= started_at AND {TIME_COL} < ended_at")
    assert (
        joined.selectExpr("avg(int(engine_on = (regime != 'parked')))").first()[0]
        > 0.95
    )


def test_detected_anomalies_match_inspection_findings(spark, sample_dir):
    fleet_readings, hired_readings, inspections = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("fuel_readings", "hired_readings", "inspections")
    )
    labels = inspections.withColumnRenamed("inspected_date", DATE_COL)
    scored_days = anomalies.score_tank_days(fleet_readings.union(hired_readings)).join(
        labels, [TANK_COL, DATE_COL]
    )
    confusion_matrix = Counter(
        map(tuple, scored_days.selectExpr("abnormal", "finding != 'ok'").collect())
    )
    assert confusion_matrix[True, True] > 9 * confusion_matrix[True, False]
    assert confusion_matrix[True, True] > confusion_matrix[False, True]


def _simulate_working_day(day, fault=None):
    """Yield synthetic (time, regime, true liters, sensor liters) samples for one day.

    The vehicle drives from 08:00 to 14:00 and refuels at 20:00.
    """
    rng, liters, minute = Random(day), 60.0, 0
    while minute < 24 * 60:
        is_driving = 8 * 60 <= minute < 14 * 60
        regime, step, noise_std = (
            ("driving", 3, 1.0) if is_driving else ("parked", 20, 0.05)
        )
        liters -= step / 60 * (4 * is_driving + 0.6 * (fault == "leak"))
        liters -= 25 * (fault == "theft" and minute == 3 * 60)
        if minute == 20 * 60:
            regime, liters = "refuelling", 60.0
        sensor_liters = (
            liters
            + rng.gauss(0, noise_std)
            + (fault == "erratic") * (-1) ** (minute // step) * 3
        )
        time = parse_ts(f"2025-01-{day:02d}") + timedelta(minutes=minute)
        yield time, regime, liters, 60.0 if fault == "stuck" else sensor_liters
        minute += step


def _liters_to_voltage(liters):
    return round(np.interp(liters, [0, 20, 40, 70], [5836, 4464, 2561, 477]))
