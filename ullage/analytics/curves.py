"""Level curves: readings calibrated to liters and smoothed with a time-decayed average."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.functions.calibration import STANDARD_KNOTS, Knots, liters_of, segment_of
from ullage.functions.clock import (
    DateTimeLike,
    to_year_month,
    to_datetime,
    timestamp_ntz_lit,
)
from ullage.functions.level import STANDARD_MODEL, LevelModel, round_level
from ullage.operators.slicing import apply_in_slices
from ullage.operators.smoothing import (
    Decay,
    compute_level_points,
    smooth_each_row,
    smooth_points,
    with_point_totals,
)
from ullage.schema import (
    DATE_COL,
    LEVEL_COL,
    MONTH_COL,
    READING_COLUMNS,
    TANK_COL,
    TIME_COL,
    VOLTAGE_COL,
)


def filter_by_day(readings: DataFrame, timestamp: DateTimeLike) -> DataFrame:
    """Filter readings to the calendar day of ``timestamp``, pruning month partitions if present."""
    day = to_datetime(timestamp).date()
    if MONTH_COL in readings.columns:
        readings = readings.where(F.col(MONTH_COL) == to_year_month(day))
    start = timestamp_ntz_lit(day)
    return readings.where(
        (F.col(TIME_COL) >= start) & (F.col(TIME_COL) < start + timedelta(days=1))
    )


def as_single_series(readings: DataFrame) -> DataFrame:
    """Assign all readings to tank 0, adding the tank column if it is missing."""
    # Catalyst would drop a plain literal from some keys but not others, causing an extra shuffle.
    return readings.withColumn(TANK_COL, (F.col(VOLTAGE_COL) * 0).cast("long"))


def calibrate(readings: DataFrame, knots: Knots = STANDARD_KNOTS) -> DataFrame:
    """Return each reading with its unrounded ``liters`` and calibration curve ``segment``."""
    voltage = F.col(VOLTAGE_COL)
    return readings.select(
        *READING_COLUMNS,
        liters_of(voltage, knots).alias("liters"),
        segment_of(voltage, knots).alias("segment"),
    )


def compute_level_curve(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return each reading, including duplicates, with its date, ``liters`` and ``fuel_level``.

    The level is the time-decayed average of the tank's liters that day, up to and including the
    reading's timestamp.
    """
    smooth = partial(smooth_each_row, time_constant_s=model.time_constant_s)
    calibrated_df = readings.select(*READING_COLUMNS, model.liters().alias("liters"))
    return apply_in_slices(calibrated_df, smooth).select(
        *READING_COLUMNS,
        DATE_COL,
        "liters",
        round_level(F.col("smoothed_liters")).alias(LEVEL_COL),
    )


def day_curve(
    readings: DataFrame, day: DateTimeLike, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return chart data for one day: the raw liters and smoothed level of each reading."""
    return compute_level_curve(filter_by_day(readings, day), model).select(
        TANK_COL, TIME_COL, "liters", LEVEL_COL
    )


def single_series_curve(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Compute the level at each distinct timestamp, treating all readings as a single series."""
    return compute_level_points(as_single_series(readings), model).select(
        TIME_COL, "readings", LEVEL_COL
    )


def compute_continuous_curve(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Compute the level and a ``continuous_level`` with no daily reset, per tank and timestamp."""
    decays = {
        LEVEL_COL: Decay(model.time_constant_s),
        "continuous_level": Decay(model.time_constant_s, restart_daily=False),
    }
    return _compute_levels_by_decay(readings, decays, model.knots)


def sweep_time_constants(
    readings: DataFrame, time_constants_s: Sequence[int], knots: Knots = STANDARD_KNOTS
) -> DataFrame:
    """Per tank and time, one ``level_<seconds>`` for each of the time constants."""
    return _compute_levels_by_decay(
        readings, {f"level_{t}": Decay(t) for t in time_constants_s}, knots
    )


def _compute_levels_by_decay(
    readings: DataFrame, decays: dict[str, Decay], knots: Knots
) -> DataFrame:
    totals_df = with_point_totals(readings, liters_of(F.col(VOLTAGE_COL), knots))
    level_cols = [round_level(F.col(name)).alias(name) for name in decays]
    return smooth_points(totals_df, decays).select(TANK_COL, TIME_COL, *level_cols)
