"""Sensor health and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics import fleet, sensors
from ullage.plans import shared_sql as sql
from ullage.sources.datasets import load


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor reporting gaps longer than two hours, including ongoing gaps."""
    return sensors.detect_reporting_gaps(load(spark, data_dir, "fuel_readings"))


REPORTING_GAPS_SQL = f"""
WITH links AS (
    SELECT tank_id, server_date_time AS gap_start,
           lead(server_date_time) OVER (PARTITION BY tank_id ORDER BY server_date_time) AS gap_end,
           max(server_date_time) OVER () AS latest
    FROM fuel_readings
)
SELECT tank_id, gap_start, gap_end, {sql.seconds_between_sql("gap_start", "coalesce(gap_end, latest)")} AS gap_s
FROM links WHERE gap_s > 7200
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of ten or more identical voltage readings spanning at least an hour."""
    return sensors.detect_stuck_runs(load(spark, data_dir, "fuel_readings"))


STUCK_SENSOR_RUNS_SQL = """
WITH pairs AS (
    SELECT *, row_number() OVER (PARTITION BY tank_id ORDER BY server_date_time, analog_in1)
              - row_number() OVER (PARTITION BY tank_id, analog_in1 ORDER BY server_date_time)
           AS run
    FROM (SELECT DISTINCT tank_id, server_date_time, analog_in1 FROM fuel_readings)
)
SELECT tank_id, min(server_date_time) AS start_time, max(server_date_time) AS end_time, analog_in1,
       count(*) AS readings
FROM pairs GROUP BY tank_id, analog_in1, run
HAVING readings >= 10 AND end_time >= start_time + INTERVAL 1 HOUR
"""


def sensor_noise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report smoothing residuals and counts of readings clamped by calibration per tank-day."""
    return sensors.build_noise_report(load(spark, data_dir, "fuel_readings"))


SENSOR_NOISE_REPORT_SQL = f"""
WITH {sql.LEVELS_CTES}
SELECT tank_id, reading_date, count(*) AS readings,
       round(sqrt(avg(pow(liters - fuel_level, 2))), 4) AS rms_residual,
       round(max(abs(liters - fuel_level)), 4) AS max_residual,
       count(*) FILTER (analog_in1 >= 5836) AS clamped_empty,
       count(*) FILTER (analog_in1 <= 477) AS clamped_full
FROM calibrated JOIN levels USING (tank_id, reading_date, server_date_time) GROUP BY 1, 2
"""


def level_error_against_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the level at each dip check and compute its error against the measured liters."""
    readings = load(spark, data_dir, "fuel_readings")
    return sensors.compute_dip_check_errors(
        readings, load(spark, data_dir, "dip_checks")
    )


LEVEL_ERROR_AGAINST_DIPS_SQL = f"""
WITH {sql.LEVELS_CTES}
SELECT check_id, d.tank_id, fuel_level, round(fuel_level - measured_liters, 6) AS error_liters
FROM dip_checks d ASOF LEFT JOIN levels l
  ON d.tank_id = l.tank_id AND checked_at::DATE = reading_date
 AND date_trunc('second', checked_at) <= server_date_time
WHERE checked_at IS NOT NULL AND measured_liters BETWEEN 0 AND 100
"""


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of readings and reporting tanks per day and per trailing week."""
    return fleet.estimate_distinct_counts(load(spark, data_dir, "fuel_readings"))
