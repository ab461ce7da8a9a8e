"""Streaming queries, each run until all messages in the topic have been processed."""

from pyspark.sql import DataFrame, SparkSession

from ullage.plans import shared_sql as sql
from ullage.sources.datasets import load, load_stream
from ullage.sources.workspace import new_temp_path
from ullage.streaming.activity import HourlyRollup, ReportingSessions
from ullage.streaming.ingest import DeduplicatingIngest
from ullage.streaming.levels import CurrentLevels, LevelCurve, LowFuelAlerts
from ullage.streaming.monitors import MalformedRateMonitor, LateMessageMonitor
from ullage.streaming.requests import PendingRequestMatcher

_LIVE_LITERS = f"{sql.MESSAGES_CTES}, readings AS (SELECT * FROM good), {sql.LITERS}"
_LIVE_LEVELS = f"{_LIVE_LITERS}, {sql.SMOOTHING_CTES}"


def stream_current_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each tank's current smoothed level from the topic."""
    return CurrentLevels(spark, new_temp_path(spark, "current")).drain(
        _load_message_stream(spark, data_dir)
    )


STREAM_CURRENT_LEVEL_SQL = f"""
WITH {_LIVE_LEVELS}
SELECT tank_id, server_date_time AS last_time, fuel_level,
       (sum(readings) OVER (PARTITION BY tank_id, reading_date))::BIGINT AS readings_that_day
FROM levels QUALIFY server_date_time = max(server_date_time) OVER (PARTITION BY tank_id)
"""


def stream_level_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the full smoothed curve, updating it when late readings arrive."""
    return LevelCurve(spark, new_temp_path(spark, "curve")).drain(
        _load_message_stream(spark, data_dir)
    )


STREAM_LEVEL_CURVE_SQL = f"""
WITH {_LIVE_LEVELS}
SELECT tank_id, server_date_time, readings, fuel_level FROM levels
"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fuel volume statistics per tank."""
    return HourlyRollup(spark, new_temp_path(spark, "hours")).drain(
        _load_message_stream(spark, data_dir)
    )


STREAM_HOURLY_ROLLUP_SQL = f"""
WITH {_LIVE_LITERS}
SELECT tank_id, date_trunc('hour', server_date_time) AS hour_start, count(*) AS readings,
       min(liters) AS min_liters, max(liters) AS max_liters, avg(liters) AS mean_liters
FROM calibrated GROUP BY 1, 2
"""


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings resent by producers so that each is stored exactly once."""
    return DeduplicatingIngest(spark, new_temp_path(spark, "distinct")).drain(
        _load_message_stream(spark, data_dir)
    )


STREAM_DEDUP_READINGS_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT DISTINCT tank_id, server_date_time, analog_in1 FROM good
"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings into periods of frequent reporting, which indicate engine activity."""
    job = ReportingSessions(spark, new_temp_path(spark, "sessions"))
    return job.drain(_load_message_stream(spark, data_dir))


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH {sql.MESSAGES_CTES},
marked AS (
    SELECT *, server_date_time > lag(server_date_time) OVER (
        PARTITION BY tank_id ORDER BY server_date_time
    ) + INTERVAL 900 SECOND AS opens
    FROM good
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tank_id ORDER BY server_date_time) AS run
    FROM marked
)
SELECT tank_id, min(server_date_time) AS start_time, max(server_date_time) AS end_time,
       count(*) AS readings, min(analog_in1) AS min_analog, max(analog_in1) AS max_analog
FROM numbered GROUP BY tank_id, run
"""


def stream_low_fuel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a tank drops below its reserve, suppressing repeats until it recovers."""
    job = LowFuelAlerts(
        spark, new_temp_path(spark, "alerts"), load(spark, data_dir, "tanks")
    )
    return job.drain(_load_message_stream(spark, data_dir))


STREAM_LOW_FUEL_ALERTS_SQL = f"""
WITH {_LIVE_LEVELS},
decisive AS (
    SELECT *, fuel_level < coalesce(reserve_liters, 10) AS low
    FROM levels LEFT JOIN tanks USING (tank_id)
    WHERE low OR fuel_level >= coalesce(reserve_liters, 10) + 5
)
SELECT tank_id, server_date_time AS alert_time, fuel_level FROM decisive
QUALIFY low AND NOT lag(low, 1, false) OVER (PARTITION BY tank_id ORDER BY server_date_time)
"""


def stream_broken_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the malformed message rate per topic partition over a one-hour sliding window."""
    return MalformedRateMonitor(spark, new_temp_path(spark, "broken-rate")).drain(
        _load_message_stream(spark, data_dir)
    )


STREAM_BROKEN_RATE_SQL = f"""
WITH {sql.MESSAGES_CTES},
placed AS (
    SELECT topic_partition, reason, time_bucket(INTERVAL 15 MINUTE, appended_at)
           - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM messages
)
SELECT topic_partition, window_start, count(*) AS messages, count(reason) AS broken,
       count(reason) / count(*) AS broken_share
FROM placed GROUP BY 1, 2
"""


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that arrive over ten minutes out of order and so change served results."""
    return LateMessageMonitor(spark, new_temp_path(spark, "late")).drain(
        _load_message_stream(spark, data_dir)
    )


STREAM_LATE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTES},
seen AS (
    SELECT topic_partition, msg_offset, tank_id, server_date_time, max(server_date_time) OVER (
        PARTITION BY topic_partition, tank_id ORDER BY msg_offset
    ) AS newest_seen
    FROM good
)
SELECT *, {sql.seconds_between_sql("server_date_time", "newest_seen")} AS behind_s FROM seen
WHERE behind_s > 600
"""


def stream_requests_meet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to a new same-day reading at or after its target within 30 minutes."""
    job = PendingRequestMatcher(spark, new_temp_path(spark, "waiting"))
    return job.drain(
        _load_message_stream(spark, data_dir),
        load_stream(spark, data_dir, "level_requests"),
    )


STREAM_REQUESTS_MEET_READINGS_SQL = f"""
WITH {_LIVE_LITERS}, {sql.REQUESTS_CTE}
SELECT request_id, appended_at AS served_at, server_date_time, liters
FROM requests r LEFT JOIN calibrated m
  ON r.tank_id = m.tank_id AND target_date = reading_date AND server_date_time >= target
 AND appended_at BETWEEN requested_at AND requested_at + INTERVAL 1800 SECOND
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY appended_at, topic_partition, msg_offset
) = 1
"""


def _load_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "sensor_messages")
