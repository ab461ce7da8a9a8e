"""Queries for alternative denoising filters and for downsampling a time series."""

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics import filters, reduction
from ullage.plans import shared_sql as sql
from ullage.sources.datasets import load


def kalman_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level and its variance with a Kalman filter that resets at midnight."""
    return filters.kalman_filter(load(spark, data_dir, "fuel_readings"))


KALMAN_LEVEL_SQL = f"""
WITH RECURSIVE {sql.CALIBRATED_CTES}, {sql.POINTS_CTE},
settings AS (SELECT 0.01::DOUBLE AS q, 4::DOUBLE AS r), {sql.KALMAN_STEPS_CTES}
SELECT tank_id, server_date_time, x AS filtered_liters, p AS filter_variance FROM steps
"""


def kalman_smoothed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate historical levels without lag by smoothing over both earlier and later readings."""
    return filters.kalman_smoother(load(spark, data_dir, "fuel_readings"))


def step_preserving_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out slosh noise while preserving the step changes from refuels and drains."""
    return filters.step_preserving(load(spark, data_dir, "fuel_readings"))


def despike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct readings, with voltage spikes flagged and replaced by the rolling median."""
    return filters.despike(load(spark, data_dir, "fuel_readings"))


DESPIKE_READINGS_SQL = """
WITH local AS (
    SELECT *, median(analog_in1::DOUBLE) OVER w AS m, mad(analog_in1::DOUBLE) OVER w AS d
    FROM (SELECT DISTINCT tank_id, server_date_time, analog_in1 FROM fuel_readings)
    WINDOW w AS (
        PARTITION BY tank_id ORDER BY server_date_time, analog_in1
        ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
)
SELECT tank_id, server_date_time, analog_in1,
       abs(analog_in1 - m) > greatest(300, 4.5 * d) AS is_spike,
       CASE WHEN is_spike THEN m ELSE analog_in1 END AS clean_analog
FROM local
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the smoothed curves to the first, last, minimum and maximum point per hour."""
    return reduction.compute_hourly_extremes(load(spark, data_dir, "fuel_readings"))


CHART_DOWNSAMPLE_SQL = f"""
WITH {sql.LEVELS_CTES}
SELECT tank_id, server_date_time, fuel_level FROM levels
WINDOW w AS (PARTITION BY tank_id, date_trunc('hour', server_date_time))
QUALIFY 1 IN (
    row_number() OVER (w ORDER BY server_date_time),
    row_number() OVER (w ORDER BY server_date_time DESC),
    row_number() OVER (w ORDER BY fuel_level, server_date_time),
    row_number() OVER (w ORDER BY fuel_level DESC, server_date_time)
)
"""


def simplify_day_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each smoothed daily curve to a few points, within a half-liter tolerance."""
    return reduction.simplified_curve(load(spark, data_dir, "fuel_readings"))


def deadband_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw readings that differ from the last retained one by over 100 or at least an hour."""
    return reduction.deadband_readings(load(spark, data_dir, "fuel_readings"))


DEADBAND_COMPRESS_SQL = """
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT *, server_date_time::DATE AS reading_date, row_number() OVER (
        PARTITION BY tank_id, server_date_time::DATE ORDER BY server_date_time, analog_in1
    ) AS place
    FROM (SELECT DISTINCT tank_id, server_date_time, analog_in1 FROM fuel_readings)
),
walk AS (
    SELECT tank_id, reading_date, place, {'t': server_date_time, 'v': analog_in1} AS kept
    FROM pairs WHERE place = 1
    UNION ALL
    SELECT p.tank_id, p.reading_date, p.place,
           CASE WHEN abs(analog_in1 - kept.v) > 100 OR server_date_time >= kept.t + INTERVAL 1 HOUR
                THEN {'t': server_date_time, 'v': analog_in1} ELSE kept END
    FROM walk w JOIN pairs p
      ON p.tank_id = w.tank_id AND p.reading_date = w.reading_date AND p.place = w.place + 1
)
SELECT tank_id, kept.t AS server_date_time, kept.v AS analog_in1, count(*) AS stands_for
FROM walk GROUP BY ALL
"""
