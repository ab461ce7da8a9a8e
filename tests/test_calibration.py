"""Tests for voltage-to-liters calibration."""

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.frames import evaluate_expression
from ullage.functions.calibration import knot_weights, liters_of, segment_of
from ullage.functions.level import LevelModel, round_level


def test_calibration_is_exact_at_knots_and_clamps_out_of_range_voltages(spark):
    expected = {0: 70.0, 477: 70.0, 2561: 40.0, 4464: 20.0, 5836: 0.0, 65535: 0.0}
    assert evaluate_expression(spark, "int", expected, liters_of) == expected


def test_null_voltage_returns_null(spark):
    assert evaluate_expression(spark, "int", [None], liters_of) == {None: None}
    assert evaluate_expression(spark, "int", [None], segment_of) == {None: None}


def test_calibration_matches_reference_and_is_non_increasing(spark):
    actual = [
        row[0] for row in spark.range(6000).select(liters_of(F.col("id"))).collect()
    ]
    assert actual == pytest.approx([by_hand.liters(voltage) for voltage in range(6000)])
    assert actual == sorted(actual, reverse=True)


def test_knots_except_highest_belong_to_lower_voltage_segment(spark):
    expected = {
        65535: 0,
        5836: 0,
        5835: 1,
        4465: 1,
        4464: 2,
        2562: 2,
        2561: 3,
        478: 3,
        477: 4,
    }
    assert evaluate_expression(spark, "int", expected, segment_of) == expected


def test_accepts_unsorted_custom_knots(spark):
    knots = [(200, 10), (100, 0), (400, 20)]
    expected = {50: 0.0, 150: 5.0, 300: 15.0, 500: 20.0}
    assert (
        evaluate_expression(
            spark, "int", expected, lambda voltage: liters_of(voltage, knots)
        )
        == expected
    )


def test_knot_weights_interpolate_between_adjacent_knots(spark):
    actual = evaluate_expression(
        spark, "int", [0, 1519], lambda voltage: F.array(*knot_weights(voltage))
    )
    assert actual == {0: [1, 0, 0, 0], 1519: [0.5, 0.5, 0, 0]}


@pytest.mark.parametrize("knots", [[(1, 1.0)], [(1, 1.0), (1, 2.0)]])
def test_calibration_requires_two_distinct_voltages(spark, knots):
    with pytest.raises(ValueError, match="two or more knots"):
        liters_of(F.lit(1), knots)


def test_levels_round_half_to_even(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 23.678: 23.68}
    assert evaluate_expression(spark, "double", expected, round_level) == expected


@pytest.mark.parametrize("time_constant_s", [0, -1, float("nan")])
def test_level_model_rejects_invalid_time_constant(time_constant_s):
    with pytest.raises(ValueError, match="time constant"):
        LevelModel(time_constant_s=time_constant_s)
