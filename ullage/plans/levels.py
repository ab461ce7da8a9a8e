"""Calibration and smoothing queries over the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics import curves, grids, tank_curves
from ullage.jobs.exports import write_levels
from ullage.plans import shared_sql as sql
from ullage.schema import MONTH_COL
from ullage.sources.datasets import load
from ullage.sources.workspace import new_temp_path

CHART_DAY = "2025-01-07"
SWEEP_TIME_CONSTANTS_S = (60, 600, 3600, 86400)


def calibrate_liters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to liters with the standard curve and report the segment used."""
    return curves.calibrate(load(spark, data_dir, "fuel_readings"))


CALIBRATE_LITERS_SQL = f"""
WITH {sql.CALIBRATED_CTES}
SELECT tank_id, server_date_time, analog_in1, liters,
       (analog_in1 < 5836)::INTEGER + (analog_in1 <= 4464)::INTEGER
       + (analog_in1 <= 2561)::INTEGER + (analog_in1 <= 477)::INTEGER AS segment
FROM calibrated
"""


def day_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day of chart data with the raw liters and smoothed level of each reading."""
    return curves.day_curve(load(spark, data_dir, "fuel_readings"), CHART_DAY)


DAY_CURVE_SQL = f"""
WITH {sql.LEVELS_CTES}
SELECT tank_id, server_date_time, liters, fuel_level
FROM calibrated JOIN levels USING (tank_id, reading_date, server_date_time)
WHERE reading_date = DATE '{CHART_DAY}'
"""


def all_days_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of liters and levels, partitioned by month, and read it back."""
    readings = load(spark, data_dir, "fuel_readings")
    return write_levels(readings, new_temp_path(spark, "levels")).drop(MONTH_COL)


ALL_DAYS_CURVE_SQL = f"""
WITH {sql.LEVELS_CTES}
SELECT tank_id, server_date_time, analog_in1, liters, fuel_level
FROM calibrated JOIN levels USING (tank_id, server_date_time)
"""


def single_series_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth all stored readings as a single sensor's time series."""
    return curves.single_series_curve(load(spark, data_dir, "fuel_readings"))


SINGLE_SERIES_CURVE_SQL = f"""
WITH {sql.CALIBRATED_CTES},
times AS (
    SELECT reading_date, server_date_time, count(*) AS readings, sum(liters) AS liters,
           exp({sql.seconds_between_sql("reading_date", "server_date_time")} / 3600 - 24) AS weight
    FROM calibrated GROUP BY reading_date, server_date_time
)
SELECT server_date_time, readings,
       {sql.rounded_level_sql("sum(liters * weight) OVER w / sum(readings * weight) OVER w")}
           AS fuel_level
FROM times WINDOW w AS (PARTITION BY reading_date ORDER BY server_date_time)
"""


def level_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each smoothed level with and without the midnight reset."""
    return curves.compute_continuous_curve(load(spark, data_dir, "fuel_readings"))


# Points more than two days old have weights below exp(-48), negligible at double precision.
LEVEL_WITHOUT_RESET_SQL = f"""
WITH {sql.LEVELS_CTES},
lingering AS (SELECT *, reading_date + unnest([0, 1, 2]) AS felt_on FROM points)
SELECT p.tank_id, p.server_date_time, p.fuel_level,
       {sql.rounded_level_sql(sql.decayed_mean_sql(3600))} AS continuous_level
FROM levels p JOIN lingering e
  ON e.tank_id = p.tank_id AND e.felt_on = p.reading_date
 AND e.server_date_time <= p.server_date_time
GROUP BY 1, 2, 3
"""


def level_time_constant_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level under time constants from one minute to one day."""
    readings = load(spark, data_dir, "fuel_readings")
    return curves.sweep_time_constants(readings, SWEEP_TIME_CONSTANTS_S)


_SWEPT = (
    f"{sql.rounded_level_sql(sql.decayed_mean_sql(t))} AS level_{t}"
    for t in SWEEP_TIME_CONSTANTS_S
)
LEVEL_TIME_CONSTANT_SWEEP_SQL = f"""
WITH {sql.CALIBRATED_CTES}, {sql.POINTS_CTE}
SELECT p.tank_id, p.server_date_time, {", ".join(_SWEPT)}
FROM {sql.EARLIER_POINTS_JOIN}
GROUP BY 1, 2
"""


def level_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute level lookups on an hourly grid for each tank-day."""
    return grids.build_hourly_grid(load(spark, data_dir, "fuel_readings"))


LEVEL_HOURLY_GRID_SQL = f"""
WITH {sql.LEVELS_CTES},
grid AS (
    SELECT tank_id, reading_date, reading_date + to_hours(unnest(range(24))) AS grid_time
    FROM (SELECT DISTINCT tank_id, reading_date FROM points)
)
SELECT g.tank_id, grid_time, server_date_time AS matched_time, fuel_level
FROM grid g ASOF LEFT JOIN levels l
  ON g.tank_id = l.tank_id AND g.reading_date = l.reading_date AND grid_time <= server_date_time
"""


def resample_liters_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample liters to a ten-minute grid by linear interpolation, skipping gaps over an hour."""
    return grids.resample_linear(load(spark, data_dir, "fuel_readings"))


RESAMPLE_LITERS_LINEAR_SQL = f"""
WITH {sql.CALIBRATED_CTES}, {sql.POINTS_CTE},
grid AS (
    SELECT tank_id, reading_date + to_minutes(10 * unnest(range(144))) AS grid_time
    FROM (SELECT DISTINCT tank_id, reading_date FROM points)
),
framed AS (
    SELECT g.*, a.liters AS liters_before, b.liters AS liters_after,
           {sql.seconds_between_sql("a.server_date_time", "grid_time")} AS into_s,
           {sql.seconds_between_sql("a.server_date_time", "b.server_date_time")} AS span_s
    FROM grid g
    ASOF JOIN points a ON g.tank_id = a.tank_id AND grid_time >= a.server_date_time
    ASOF JOIN points b ON g.tank_id = b.tank_id AND grid_time <= b.server_date_time
)
SELECT tank_id, grid_time,
       liters_before + coalesce((liters_after - liters_before) * into_s / nullif(span_s, 0), 0)
           AS liters,
       span_s > 0 AS interpolated
FROM framed WHERE span_s <= 3600
"""


def check_calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each calibration curve and count its total and out-of-range readings."""
    return tank_curves.check_curves(
        load(spark, data_dir, "calibration_knots"),
        load(spark, data_dir, "tanks"),
        load(spark, data_dir, "fuel_readings"),
    )


CHECK_CALIBRATION_CURVES_SQL = """
WITH knots AS (SELECT * FROM calibration_knots WHERE analog_in1 IS NOT NULL AND liters IS NOT NULL),
curves AS (
    SELECT curve_id, count(DISTINCT analog_in1) AS voltages,
           min(analog_in1) AS lowest, max(analog_in1) AS highest
    FROM (SELECT curve_id FROM calibration_knots UNION SELECT curve_id FROM tanks)
    LEFT JOIN knots USING (curve_id) WHERE curve_id IS NOT NULL GROUP BY curve_id
),
faults AS (
    SELECT curve_id, bool_or(a.analog_in1 = b.analog_in1) AS conflicting
    FROM knots a JOIN knots b USING (curve_id)
    WHERE a.analog_in1 <= b.analog_in1 AND a.liters < b.liters GROUP BY curve_id
)
SELECT curve_id, voltages,
       CASE WHEN voltages < 2 THEN 'too_few_knots' WHEN conflicting THEN 'conflicting'
            WHEN NOT conflicting THEN 'rising' ELSE 'ok' END AS status,
       count(DISTINCT tank_id) AS tanks, count(analog_in1) AS readings,
       count(*) FILTER (analog_in1 < lowest OR analog_in1 > highest) AS out_of_range
FROM curves LEFT JOIN faults USING (curve_id) LEFT JOIN tanks USING (curve_id)
LEFT JOIN fuel_readings USING (tank_id)
GROUP BY 1, 2, 3
"""


def calibrate_by_tank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate and smooth the full history using tank-specific calibration curves."""
    return tank_curves.compute_tank_curve_levels(
        load(spark, data_dir, "fuel_readings"),
        load(spark, data_dir, "tanks"),
        load(spark, data_dir, "calibration_knots"),
    )


CALIBRATE_BY_TANK_CURVE_SQL = f"""
WITH knots AS (
    SELECT curve_id, analog_in1::BIGINT AS x, avg(liters) AS y FROM calibration_knots
    WHERE analog_in1 IS NOT NULL AND liters IS NOT NULL
    GROUP BY 1, 2 QUALIFY count(*) OVER (PARTITION BY curve_id) >= 2
),
standard AS (WITH {sql.CALIBRATED_CTES} SELECT * FROM calibrated LEFT JOIN tanks USING (tank_id)),
calibrated AS (
    SELECT tank_id, reading_date, server_date_time, analog_in1,
           coalesce(a.x, b.x) IS NOT NULL AS own_curve,
           coalesce(a.y + (b.y - a.y) * (analog_in1 - a.x) / (b.x - a.x), a.y, b.y, s.liters)
               AS liters
    FROM standard s
    ASOF LEFT JOIN knots a ON s.curve_id = a.curve_id AND analog_in1 >= a.x
    ASOF LEFT JOIN knots b ON s.curve_id = b.curve_id AND analog_in1 < b.x
),
{sql.SMOOTHING_CTES}
SELECT tank_id, server_date_time, analog_in1, own_curve, liters, smoothed_liters
FROM calibrated JOIN levels USING (tank_id, server_date_time)
"""
