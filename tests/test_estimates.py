"""Tests that approximate reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests import by_hand
from tests.frames import collect_sorted_rows
from ullage.plans import fuel, requests, sensors
from ullage.schema import READING_COLUMNS
from ullage.sources.datasets import load


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return collect_sorted_rows(load(spark, data_dir, "fuel_readings"), *READING_COLUMNS)


@pytest.fixture(scope="module")
def by_day(stored):
    readings_by_day = defaultdict(list)
    for reading in stored:
        readings_by_day[reading[1].date()].append(reading)
    return dict(readings_by_day)


@pytest.fixture(scope="module")
def asked(spark, data_dir):
    request_rows = load(spark, data_dir, "level_requests").collect()
    return {request_id: (tank, target) for request_id, tank, target, _ in request_rows}


def test_daily_quantiles_are_observed_values_within_rank_error(spark, data_dir, by_day):
    actual = fuel.approx_liters_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in actual} == {
        day: len(rows) for day, rows in by_day.items()
    }
    for day, count, *estimates in actual:
        liters = sorted(by_hand.liters(voltage) for *_, voltage in by_day[day])
        for quantile, value in zip((0.05, 0.5, 0.95), estimates, strict=True):
            min_rank = bisect_left(liters, value - 1e-9) + 1
            max_rank = bisect_right(liters, value + 1e-9)
            tolerance = 0.01 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_distinct_counts_are_within_five_percent(spark, data_dir, by_day):
    actual = sensors.approx_distinct_readings(spark, data_dir).collect()
    assert {row[0]: row[1] for row in actual} == {
        day: len(rows) for day, rows in by_day.items()
    }
    for day, _, *estimates in actual:
        tanks_by_day = {
            date: {tank for tank, *_ in rows} for date, rows in by_day.items()
        }
        trailing_week_tanks = set().union(
            *(tanks_by_day[date] for date in tanks_by_day if 0 <= (day - date).days < 7)
        )
        exact_counts = [
            len(set(by_day[day])),
            len(tanks_by_day[day]),
            len(trailing_week_tanks),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_popular_tank_days_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    valid_requests = set(load(spark, data_dir, "level_requests").dropna().collect())
    counts = Counter((tank, target.date()) for _, tank, target, _ in valid_requests)
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            requests.approx_popular_tank_days(spark, data_dir)
        )
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * len(valid_requests)
    } <= set(actual)
    assert all(
        counts[key] == count >= 0.001 * len(valid_requests)
        for key, count in actual.items()
    )
    assert 0 < len(actual) < len(counts)


def test_summary_levels_come_from_matching_quarter_hour(tight, data_dir, stored, asked):
    tank_days = by_hand.group_by_tank_day(stored)
    actual = collect_sorted_rows(requests.approx_levels_from_summary(tight, data_dir))
    assert [request_id for request_id, *_ in actual] == sorted(asked)
    for request_id, has_answer, level in actual:
        tank, target = asked[request_id]
        points = tank_days.get((tank, target and target.date()), {})
        matched_ts = next(
            (ts for ts in points if ts >= target.replace(microsecond=0)), None
        )
        assert has_answer == (matched_ts is not None) == (level is not None)
        if has_answer:
            bucket_timestamps = [
                ts
                for ts in points
                if _quarter_hour_key(ts) == _quarter_hour_key(matched_ts)
            ]
            assert level in [
                round(by_hand.exponential_weighted_mean(points, ts), 2)
                for ts in bucket_timestamps
            ]


def _quarter_hour_key(ts):
    return ts.hour, ts.minute // 15
