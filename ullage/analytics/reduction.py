"""Downsample time series for charting and storage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.functions.clock import HOUR_S
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.operators.smoothing import compute_level_points
from ullage.operators.thinning import deadband, simplify
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL, VOLTAGE_COL


def compute_hourly_extremes(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return each tank-hour's first, last, minimum and maximum level, breaking ties by earliest time."""
    point = F.struct(TIME_COL, LEVEL_COL).alias("point")
    extremes = F.array(
        F.min(point),
        F.max(point),
        F.min(F.struct(LEVEL_COL, point))["point"],
        F.min(F.struct(-F.col(LEVEL_COL), point))["point"],
    )

    def aggregate_by_hour(points: DataFrame, _slicing: SliceConfig) -> DataFrame:
        return points.groupBy(TANK_COL, DATE_COL, F.hour(TIME_COL)).agg(
            F.array_distinct(extremes).alias("chosen")
        )

    return compute_level_points(readings, model, aggregate_by_hour).select(
        TANK_COL, F.inline("chosen")
    )


def simplified_curve(
    readings: DataFrame,
    tolerance_liters: float = 0.5,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Simplify each tank-day to a polyline that stays within ``tolerance_liters`` of every level."""
    return compute_level_points(
        readings, model, partial(simplify, tolerance_liters=tolerance_liters)
    )


def deadband_readings(
    readings: DataFrame, band: int = 100, heartbeat_s: int = HOUR_S
) -> DataFrame:
    """Keep heartbeat readings and changes larger than ``band``, counting the readings each represents."""

    def compress(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        return deadband(
            slicing.collapse(df, [TIME_COL, VOLTAGE_COL]), slicing, band, heartbeat_s
        )

    return apply_in_slices(readings, compress)
