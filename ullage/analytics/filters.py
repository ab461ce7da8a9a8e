"""Denoising filters that can be used instead of the time-decayed average."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ullage.functions.columns import row_median
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators import kalman
from ullage.operators.neighbours import with_neighbours
from ullage.operators.slicing import SliceConfig, SliceTransform, apply_in_slices
from ullage.operators.smoothing import aggregate_reading_points
from ullage.operators.total_variation import denoise
from ullage.schema import READING_COLUMNS, TIME_COL, VOLTAGE_COL

# Variances in liters squared: process noise per second and measurement noise per reading.
PROCESS_NOISE = 0.01
SENSOR_NOISE = 4.0


def kalman_filter(
    readings: DataFrame,
    process_noise: float = PROCESS_NOISE,
    sensor_noise: float = SENSOR_NOISE,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Estimate liters and their variance per tank and timestamp from that day's readings so far."""
    return apply_random_walk_model(
        readings, process_noise, sensor_noise, model, kalman.filter_forward
    )


def kalman_smoother(
    readings: DataFrame,
    process_noise: float = PROCESS_NOISE,
    sensor_noise: float = SENSOR_NOISE,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Estimate liters per tank and timestamp from the full day's readings, which avoids lag."""
    return apply_random_walk_model(
        readings, process_noise, sensor_noise, model, kalman.smooth_both_ways
    )


def apply_random_walk_model(
    readings: DataFrame,
    process_noise: float,
    sensor_noise: float,
    model: LevelModel,
    estimator: SliceTransform,
) -> DataFrame:
    """Model the readings as noisy observations of a random walk and apply ``estimator`` to them."""
    if process_noise <= 0 or sensor_noise <= 0:
        raise ValueError("both noise settings must be positive")

    def estimate_levels(df: DataFrame, slice_config: SliceConfig) -> DataFrame:
        points = kalman.with_gaps(
            aggregate_reading_points(df, slice_config, model.liters()), slice_config
        )
        process_variance = F.col("gap_s") * process_noise
        return estimator(
            kalman.observations(
                points, process_variance, sensor_noise, slice_config.keys
            ),
            slice_config,
        )

    return apply_in_slices(readings, estimate_levels)


def step_preserving(
    readings: DataFrame, penalty: float = 5.0, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Estimate liters per tank and timestamp using total variation denoising.

    This removes slosh noise while preserving refuels and drains as step changes.
    """

    def denoise_levels(df: DataFrame, slice_config: SliceConfig) -> DataFrame:
        return denoise(
            aggregate_reading_points(df, slice_config, model.liters()),
            slice_config,
            penalty,
        )

    return apply_in_slices(readings, denoise_levels)


def despike(
    readings: DataFrame,
    half_window: int = 3,
    min_jump: float = 300,
    mad_multiplier: float = 4.5,
) -> DataFrame:
    """Apply a Hampel filter to each tank's distinct readings, ordered by time and then voltage.

    The window covers a reading and ``half_window`` rows on each side. The reading is a spike if
    its distance from the window median exceeds both ``min_jump`` and ``mad_multiplier`` times the
    window's median absolute deviation (MAD). ``clean_analog`` replaces a spike with that median.
    """
    lag_offsets = {
        f"_near_{half_window + offset}": offset
        for offset in range(-half_window, half_window + 1)
        if offset
    }
    order_cols = [TIME_COL, VOLTAGE_COL]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(VOLTAGE_COL, offset).over(window)
            for name, offset in lag_offsets.items()
        }

    def add_neighbour_voltages(df: DataFrame, slice_config: SliceConfig) -> DataFrame:
        distinct_df = slice_config.collapse(df, order_cols)
        return with_neighbours(
            distinct_df,
            slice_config,
            build_lag_columns,
            reach=half_window,
            order=order_cols,
        )

    window_voltages = [F.col(name) for name in (VOLTAGE_COL, *lag_offsets)]
    median = F.col("_middle")
    mad = row_median(*(F.abs(voltage - median) for voltage in window_voltages))
    deviation = F.abs(F.col(VOLTAGE_COL) - median)
    clean_voltage = F.when(F.col("is_spike"), median).otherwise(F.col(VOLTAGE_COL))
    return (
        apply_in_slices(readings, add_neighbour_voltages)
        .withColumn("_middle", row_median(*window_voltages))
        .withColumn(
            "is_spike", (deviation > min_jump) & (deviation > mad_multiplier * mad)
        )
        .select(*READING_COLUMNS, "is_spike", clean_voltage.alias("clean_analog"))
    )
