"""Tests for the execution cost of the main queries: scans, shuffles and sorts."""

import re

import pytest

from tests.comparing import get_physical_plan
from tests.watching import counting_scans, scratch_tables
from ullage.analytics.delivery import compute_arrival_delays
from ullage.analytics.lookups import answer_requests, level_at
from ullage.functions.clock import month_of
from ullage.functions.payloads import decode_valid_messages
from ullage.plans.catalog import QUERIES
from ullage.schema import MONTH_COL, TIME_COL
from ullage.sources.datasets import load


def test_point_lookup_prunes_partitions_and_pushes_down_day_filter_without_sorting(
    spark, odd_dir, tmp_path
):
    readings = load(spark, odd_dir, "fuel_readings").withColumn(
        MONTH_COL, month_of(TIME_COL)
    )
    readings.write.partitionBy(MONTH_COL).parquet(str(tmp_path / "store"))
    plan = get_physical_plan(
        level_at(spark.read.parquet(str(tmp_path / "store")), "2025-01-07 13:23:23")
    )
    assert re.search(r"PartitionFilters: \[[^]]*yyyymm#\d+ = 202501", plan)
    assert "GreaterThanOrEqual(server_date_time,2025-01-07T00:00)" in plan
    assert "LessThan(server_date_time,2025-01-08T00:00)" in plan
    assert "stored_at" not in plan
    assert "Sort" not in plan


def test_requests_scan_readings_twice_even_with_skewed_tank(either, odd_dir):
    with counting_scans(load(either, odd_dir, "fuel_readings")) as (readings, scans):
        responses = answer_requests(readings, load(either, odd_dir, "level_requests"))
        responses.collect()
    assert scans == [2]
    plan = get_physical_plan(responses)
    assert "LeftSemi" in plan[plan.index("Window [sum(") :]


def test_arrival_delays_scan_readings_twice(spark, odd_dir):
    with counting_scans(load(spark, odd_dir, "fuel_readings")) as (readings, scans):
        compute_arrival_delays(readings).collect()
    assert scans == [2]


def test_adaptive_filter_materializes_points_once(spark, odd_dir):
    with scratch_tables(spark) as scratch_paths:
        point_count = QUERIES["adaptive_level_filter"](spark, odd_dir).count()
    assert [spark.read.parquet(str(path)).count() for path in scratch_paths].count(
        point_count
    ) == 1


def test_calibration_needs_no_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(
        QUERIES["calibrate_liters"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name", ["day_curve", "single_series_curve", "level_hourly_grid"]
)
def test_curve_query_needs_one_shuffle(spark, odd_dir, name):
    assert get_physical_plan(QUERIES[name](spark, odd_dir)).count("Exchange") == 1


def test_valid_payload_is_parsed_once(spark, odd_dir):
    plan = get_physical_plan(
        decode_valid_messages(load(spark, odd_dir, "sensor_messages"))
    )
    assert plan.count("from_json(StructField(ServerDateTime") == 1


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name",
    [
        "answer_level_requests",
        "chart_downsample",
        "daily_level_summary",
        "day_curve",
        "kalman_level",
        "last_known_level",
        "level_time_constant_sweep",
        "level_without_reset",
        "sensor_noise_report",
        "single_series_curve",
    ],
)
def test_readings_are_shuffled_once_by_tank_and_day_and_sorted_once(
    spark, odd_dir, name
):
    result = QUERIES[name](spark, odd_dir)
    result.collect()
    plan = get_physical_plan(result)
    assert plan.count("fuel_readings.parquet") == 1
    assert (
        len(
            re.findall(
                r"Sort \[tank_id\S+ [A-Z ]+, reading_date.*server_date_time", plan
            )
        )
        == 1
    )
    assert re.search(r"Exchange hashpartitioning\(tank_id#\d+L, reading_date", plan)
    assert "SinglePartition" not in plan
