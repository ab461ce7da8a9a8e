"""Point-in-time fuel level lookups and reports on their results."""

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics import fleet, grids, lookups
from ullage.jobs.exports import write_summary
from ullage.plans import shared_sql as sql
from ullage.sources.datasets import load
from ullage.sources.workspace import new_temp_path

EXAMPLE_TARGET = "2025-01-07 13:23:23"


def level_at_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's calibrated, smoothed fuel level at the target timestamp."""
    return lookups.level_at(load(spark, data_dir, "fuel_readings"), EXAMPLE_TARGET)


_FROM_TARGET_ON = f"""
server_date_time >= TIMESTAMP '{EXAMPLE_TARGET}'
AND reading_date = CAST(TIMESTAMP '{EXAMPLE_TARGET}' AS DATE)"""

LEVEL_AT_DATETIME_SQL = f"""
WITH {sql.LEVELS_CTES}
SELECT tank_id, min(server_date_time) AS matched_time,
       arg_min(fuel_level, server_date_time) AS fuel_level
FROM levels WHERE {_FROM_TARGET_ON} GROUP BY tank_id
"""


def single_series_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response for one timestamp, treating all readings as a single sensor's series."""
    return lookups.get_level_response(
        load(spark, data_dir, "fuel_readings"), EXAMPLE_TARGET
    )


SINGLE_SERIES_RESPONSE_SQL = f"""
WITH {sql.CALIBRATED_CTES}, {sql.POINTS_CTE},
hit AS (SELECT min(server_date_time) AS server_date_time FROM points WHERE {_FROM_TARGET_ON}),
answer AS (
    SELECT {sql.rounded_level_sql(sql.decayed_mean_sql(3600))} AS fuel_level
    FROM hit p JOIN points e
      ON e.server_date_time BETWEEN date_trunc('day', p.server_date_time) AND p.server_date_time
)
SELECT {sql.RESPONSE_EXPRS} FROM answer
"""


def answer_level_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for each logged request, using the default when no reading matches."""
    return lookups.answer_requests(*_load_readings_and_requests(spark, data_dir))


ANSWER_LEVEL_REQUESTS_SQL = f"""
WITH {sql.LEVELS_CTES}, {sql.MATCHES_CTES}
SELECT request_id, {sql.RESPONSE_EXPRS} FROM matches
"""


def last_known_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest level as of each request's target time, with no staleness limit."""
    return lookups.get_last_known_levels(*_load_readings_and_requests(spark, data_dir))


LAST_KNOWN_LEVEL_SQL = f"""
WITH {sql.LEVELS_CTES}, {sql.REQUESTS_CTE}
SELECT request_id, server_date_time AS matched_time, fuel_level,
       {sql.seconds_between_sql("server_date_time", "target")} AS age_s
FROM requests r ASOF LEFT JOIN levels l ON r.tank_id = l.tank_id AND target >= server_date_time
"""


def request_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched reading for each request, or the reason there was no match."""
    return lookups.audit_matches(*_load_readings_and_requests(spark, data_dir))


REQUEST_MATCH_AUDIT_SQL = f"""
WITH {sql.LEVELS_CTES}, {sql.MATCHES_CTES}
SELECT request_id,
       CASE WHEN tank_id IS NULL OR target IS NULL THEN 'incomplete'
            WHEN tank_id NOT IN (SELECT tank_id FROM points) THEN 'no_readings'
            WHEN NOT EXISTS (
                SELECT 1 FROM points p WHERE p.tank_id = m.tank_id AND reading_date = target_date
            ) THEN 'empty_day'
            WHEN matched_time IS NULL THEN 'after_last' ELSE 'matched' END AS outcome,
       matched_time, {sql.seconds_between_sql("target", "matched_time")} AS ahead_s, fuel_level
FROM matches m
"""


def answers_changed_by_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's result as of request time with its current result and flag changes."""
    return lookups.compare_point_in_time_answers(
        *_load_readings_and_requests(spark, data_dir)
    )


ANSWERS_CHANGED_BY_LATE_ROWS_SQL = f"""
WITH {sql.LEVELS_CTES}, {sql.MATCHES_CTES},
visible AS (
    SELECT request_id, server_date_time, liters, 1 AS readings,
           min(server_date_time) FILTER (server_date_time >= target)
               OVER (PARTITION BY request_id) AS hit
    FROM requests r JOIN calibrated c
      ON r.tank_id = c.tank_id AND target_date = reading_date AND stored_at <= requested_at
),
replayed AS (
    SELECT request_id, {sql.rounded_level_sql(sql.decayed_mean_sql(3600, "hit"))} AS level_then
    FROM visible e WHERE server_date_time <= hit GROUP BY request_id
)
SELECT request_id, level_then, fuel_level AS level_now,
       level_then IS DISTINCT FROM fuel_level AS changed
FROM matches LEFT JOIN replayed USING (request_id)
"""


def approx_levels_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 15-minute summary table and approximate each requested level from it alone."""
    readings, requests = _load_readings_and_requests(spark, data_dir)
    summary = write_summary(readings, new_temp_path(spark, "summary"))
    return grids.answer_from_summary(summary, requests)


def approx_popular_tank_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently requested tank-days, whose curves are worth precomputing."""
    return fleet.find_frequent_tank_days(load(spark, data_dir, "level_requests"))


def _load_readings_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "fuel_readings"), load(
        spark, data_dir, "level_requests"
    )
