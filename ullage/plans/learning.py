"""Model fitting, hyperparameter tuning, forecasting and scoring queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ullage.models import (
    adaptive,
    anomalies,
    calibration,
    estimator,
    forecasts,
    profiles,
    tuning,
)
from ullage.operators.steady import build_steady_series
from ullage.plans import shared_sql as sql
from ullage.sources.datasets import load
from ullage.sources.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

DRIFT_ORIGIN = "2025-01-01 00:00:00"
FIRST_HELD_OUT_CHECK = "2025-01-25"
FIRST_FORECAST_DAY = "2025-01-28"

_CALIBRATED_CHECKS = f"""
readings AS (
    SELECT *, checked_at AS server_date_time FROM dip_checks
    WHERE analog_in1 IS NOT NULL AND measured_liters BETWEEN 0 AND 100
), {sql.LITERS}"""


def fit_tank_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each tank's liters at the four standard knot voltages and write them as a knot table."""
    dip_checks = load(spark, data_dir, "dip_checks")
    return calibration.write_fitted_knots(
        dip_checks, new_temp_path(spark, "fitted-knots")
    )


def fit_monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration curve per tank, with liters non-increasing in voltage."""
    return calibration.fit_monotone(load(spark, data_dir, "dip_checks"))


# Uses the min-max formula for isotonic regression over the means of all voltage ranges.
FIT_MONOTONE_CALIBRATION_SQL = f"""
WITH {_CALIBRATED_CHECKS},
totals AS (
    SELECT tank_id, analog_in1, count(*) AS checks, sum(measured_liters) AS liters
    FROM readings GROUP BY 1, 2
),
ranges AS (
    SELECT b.*, a.analog_in1 AS lowest, sum(b.liters) OVER w / sum(b.checks) OVER w AS mean
    FROM totals a JOIN totals b ON a.tank_id = b.tank_id AND a.analog_in1 <= b.analog_in1
    WINDOW w AS (PARTITION BY a.tank_id, a.analog_in1 ORDER BY b.analog_in1)
),
peaks AS (
    SELECT *, max(mean) OVER (PARTITION BY tank_id, lowest ORDER BY analog_in1 DESC) AS peak
    FROM ranges
)
SELECT tank_id, analog_in1, checks, min(peak) AS fitted_liters FROM peaks GROUP BY 1, 2, 3
"""


def fit_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's drift rate relative to manual dip checks."""
    return calibration.fit_drift(load(spark, data_dir, "dip_checks"), DRIFT_ORIGIN)


FIT_SENSOR_DRIFT_SQL = f"""
WITH {_CALIBRATED_CHECKS},
errors AS (
    SELECT tank_id, reading_date, liters - measured_liters AS y,
           {sql.seconds_between_sql(f"TIMESTAMP '{DRIFT_ORIGIN}'", "checked_at")} / 86400 AS x
    FROM calibrated WHERE checked_at IS NOT NULL
)
SELECT tank_id, count(*) AS checks, round(regr_slope(y, x), 4) AS drift_per_day,
       round(regr_intercept(y, x), 4) AS offset_liters
FROM errors GROUP BY tank_id HAVING checks >= 5 AND count(DISTINCT reading_date) >= 2
"""


def tune_time_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which smoothing time constant agrees best with hand measurements."""
    readings = load(spark, data_dir, "fuel_readings")
    return tuning.tune_time_constant(readings, load(spark, data_dir, "dip_checks"))


TUNE_TIME_CONSTANT_SQL = f"""
WITH {sql.CALIBRATED_CTES}, {sql.POINTS_CTE},
earlier AS (
    SELECT check_id, measured_liters, p.*,
           max(server_date_time) OVER (PARTITION BY check_id) AS newest
    FROM dip_checks d JOIN points p
      ON d.tank_id = p.tank_id AND checked_at::DATE = reading_date
     AND server_date_time <= checked_at
    WHERE measured_liters BETWEEN 0 AND 100
),
misses AS (
    SELECT time_constant_s,
           abs({sql.decayed_mean_sql("time_constant_s", "newest")} - measured_liters) AS miss
    FROM (SELECT *, unnest([60, 300, 900, 1800, 3600, 7200]) AS time_constant_s FROM earlier) e
    GROUP BY check_id, measured_liters, time_constant_s
)
SELECT time_constant_s, count(*) AS checks, avg(miss) AS mean_abs_error,
       row_number() OVER (ORDER BY avg(miss), time_constant_s) = 1 AS chosen
FROM misses GROUP BY time_constant_s
"""


def tune_kalman_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the Kalman filter's process and sensor noise for each tank from its readings."""
    return tuning.tune_kalman_noise(load(spark, data_dir, "fuel_readings"))


TUNE_KALMAN_NOISE_SQL = f"""
WITH RECURSIVE {sql.CALIBRATED_CTES}, {sql.POINTS_CTE},
settings AS (
    SELECT q, unnest([0.25, 1, 4, 16])::DOUBLE AS r
    FROM (SELECT unnest([0.001, 0.01, 0.1])::DOUBLE AS q)
), {sql.KALMAN_STEPS_CTES}
SELECT tank_id, count(*) AS updates, q AS process_noise, r AS sensor_noise, avg(loss) AS mean_loss
FROM steps WHERE loss IS NOT NULL GROUP BY tank_id, q, r
QUALIFY row_number() OVER (PARTITION BY tank_id ORDER BY avg(loss), q, r) = 1
"""


def learn_level_estimator(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Train the estimator and predict the true level at held-out dip checks. Also write error
    metrics for the model and the standard level baseline to a table.
    """
    estimates = materialize(_estimate_held_out(spark, data_dir), "estimates")
    _write_metrics(
        estimator.evaluate_held_out(estimates), errors_path, "level-estimator-errors"
    )
    return estimates.drop("measured_liters")


def level_estimator_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median error of the estimator and the standard level on held-out dip checks."""
    return estimator.evaluate_held_out(_estimate_held_out(spark, data_dir))


def forecast_daily_consumption(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Forecast each tank's daily consumption for the next week. Also write that week's error
    metrics for the forecast and a mean baseline to a table.
    """
    readings = load(spark, data_dir, "fuel_readings")
    forecast = forecasts.forecast_consumption(readings, FIRST_FORECAST_DAY)
    _write_metrics(
        forecasts.evaluate_forecast(forecast, readings), errors_path, "forecast-errors"
    )
    return forecast.drop("mean_liters")


def consumption_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error of the forecast and a per-tank mean baseline on the held-out week."""
    readings = load(spark, data_dir, "fuel_readings")
    return forecasts.evaluate_forecast(
        forecasts.forecast_consumption(readings, FIRST_FORECAST_DAY), readings
    )


def forecast_time_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hours until each tank is empty from its linear trend since the last refill."""
    return forecasts.estimate_time_to_empty(
        build_steady_series(load(spark, data_dir, "fuel_readings"))
    )


FORECAST_TIME_TO_EMPTY_SQL = f"""
WITH {sql.STEADY_SERIES_CTES},
taken AS (
    SELECT *, {sql.seconds_between_sql("max(quarter_start) OVER w", "quarter_start")} / 3600 AS x
    FROM steady WINDOW w AS (PARTITION BY tank_id)
    QUALIFY place >= coalesce(max(place) FILTER (step > 6) OVER w, 1)
),
trends AS (
    SELECT tank_id, arg_max(liters, place) AS final,
           CASE WHEN count(*) >= 4 THEN -regr_slope(liters, x) END AS rate
    FROM taken GROUP BY tank_id
)
SELECT tank_id, round(final, 3) AS last_liters, round(rate, 3) AS liters_per_hour,
       CASE WHEN rate > 0.01 THEN round(final / rate, 3) END AS hours_left
FROM trends
"""


def cluster_usage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tanks into four groups by their hour-of-day activity profile."""
    return profiles.cluster_profiles(load(spark, data_dir, "fuel_readings"))


def adaptive_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point as parked, driving or refuelling and apply state-specific filtering."""
    readings = load(spark, data_dir, "fuel_readings")
    result = adaptive.adaptive_filter(readings, load(spark, data_dir, "dip_checks"))
    log.info("adaptive filter, process noise: %s", result.process_noise)
    return result.levels


def detect_abnormal_tank_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tank-days against each tank's baseline and label anomalies with a suspected cause."""
    return anomalies.score_tank_days(load(spark, data_dir, "fuel_readings"))


def _estimate_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("fuel_readings", "dip_checks", "tanks", "calibration_knots")
    tables = (load(spark, data_dir, name) for name in table_names)
    return estimator.estimate_held_out(*tables, FIRST_HELD_OUT_CHECK)


def _write_metrics(metrics: DataFrame, path: str | None, name: str) -> None:
    """Write a metrics row to a new Parquet table at ``path`` (default: a workspace temp path)."""
    path = path or new_temp_path(metrics.sparkSession, name)
    metrics.write.parquet(path)
    log.info("%s are in %s", name.replace("-", " "), path)
