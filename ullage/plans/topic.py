"""Queries that ingest topic messages into the store and report rejected or missing messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.analytics import delivery
from ullage.jobs.publishing import republish
from ullage.jobs.quarantine import quarantine
from ullage.plans import shared_sql as sql
from ullage.schema import TANK_COL
from ullage.service import FuelLevelService
from ullage.sources.datasets import load, load_stream
from ullage.sources.topics import DEFAULT_GROUP, FolderTopic
from ullage.sources.workspace import new_temp_path
from ullage.streaming.ingest import Ingest

RETAINED_SINCE = "2025-01-29 00:00:00"


def ingest_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the store, quarantining blocks with over ten malformed messages."""
    job = Ingest(spark, new_temp_path(spark, "ingest"))
    return job.drain(load_stream(spark, data_dir, "sensor_messages"))


INGEST_TO_STORE_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT tank_id, server_date_time, analog_in1, {sql.MONTH_EXPR}
FROM good ANTI JOIN failed_blocks USING (block_id)
"""


def keyless_topic_to_answers(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Ingest the topic as a single sensor, and return each response with the available range."""
    service_dir = new_temp_path(spark, "service")
    max_malformed = delivery.MAX_MALFORMED_PER_BLOCK
    service = FuelLevelService(
        spark, service_dir, max_broken=max_malformed, group=group
    )
    tank_override = {TANK_COL: F.lit(0).cast("long")}
    service.ingest.drain(
        load_stream(spark, data_dir, "sensor_messages").withColumns(tank_override)
    )
    responses = service.answer(
        load(spark, data_dir, "level_requests").withColumns(tank_override)
    )
    return service.with_ready_range(responses)


KEYLESS_TOPIC_TO_ANSWERS_SQL = f"""
WITH sensor_messages AS (SELECT * REPLACE (0 AS tank_id) FROM main.sensor_messages),
level_requests AS (SELECT * REPLACE (0 AS tank_id) FROM main.level_requests), {sql.MESSAGES_CTES},
readings AS (SELECT * FROM good ANTI JOIN failed_blocks USING (block_id)), {sql.LITERS},
weighted AS (
    SELECT *, exp({sql.seconds_between_sql("reading_date::TIMESTAMP", "server_date_time")} / 3600) AS weight
    FROM calibrated
),
levels AS (
    SELECT DISTINCT tank_id, reading_date, server_date_time,
           {sql.rounded_level_sql("sum(liters * weight) OVER w / sum(weight) OVER w")} AS fuel_level
    FROM weighted WINDOW w AS (PARTITION BY reading_date ORDER BY server_date_time)
), {sql.MATCHES_CTES}
SELECT request_id, {sql.RESPONSE_EXPRS},
       (SELECT min(server_date_time) FROM readings) AS ready_from,
       (SELECT max(server_date_time) FROM readings) AS ready_to
FROM matches
"""


def broken_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages, and return each with its partition, offset and reason."""
    malformed = quarantine(
        load(spark, data_dir, "sensor_messages"), new_temp_path(spark, "quarantine")
    )
    return malformed.select(
        "topic_partition", "msg_offset", "block_id", "payload", "reason"
    )


BROKEN_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT topic_partition, msg_offset, block_id, payload, reason FROM messages WHERE reason IS NOT NULL
"""


def consumer_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset where a strict consumer would stop and its backlog, per partition."""
    return delivery.find_consumer_stop_points(load(spark, data_dir, "sensor_messages"))


CONSUMER_STOP_POINTS_SQL = f"""
WITH {sql.MESSAGES_CTES},
stops AS (
    SELECT topic_partition, count(DISTINCT block_id) AS failed, min(msg_offset) AS stop_offset
    FROM messages JOIN failed_blocks USING (block_id) GROUP BY topic_partition
)
SELECT topic_partition, count(*) AS messages, count(reason) AS broken,
       coalesce(failed, 0) AS failed_blocks, stop_offset,
       count(*) FILTER (reason IS NULL AND coalesce(msg_offset < stop_offset, true)) AS good_before,
       count(*) FILTER (reason IS NULL AND msg_offset >= stop_offset) AS good_waiting
FROM messages LEFT JOIN stops USING (topic_partition)
GROUP BY topic_partition, failed, stop_offset
"""


def republish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored readings as JSON messages, and return the topic's contents."""
    topic = FolderTopic(spark, new_temp_path(spark, "topic"))
    republish(load(spark, data_dir, "fuel_readings"), topic)
    return topic.sent().select(TANK_COL, "payload")


REPUBLISH_READINGS_SQL = f"SELECT tank_id, {sql.PAYLOAD_EXPR} FROM fuel_readings"


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings lost or duplicated between topic and store, within the one-week retention."""
    messages = load(spark, data_dir, "sensor_messages")
    return delivery.reconcile(
        messages, load(spark, data_dir, "fuel_readings"), RETAINED_SINCE
    )


RECONCILE_TOPIC_WITH_STORE_SQL = f"""
WITH {sql.MESSAGES_CTES},
sent AS (SELECT tank_id, server_date_time, analog_in1, count(*) AS n FROM good GROUP BY ALL),
held AS (
    SELECT tank_id, server_date_time, analog_in1, count(*) AS m FROM fuel_readings GROUP BY ALL
)
SELECT tank_id, server_date_time, analog_in1,
       coalesce(n, 0) AS in_topic, coalesce(m, 0) AS in_store,
       CASE WHEN m IS NULL THEN 'not_stored' WHEN n IS NULL THEN 'not_in_topic'
            ELSE 'count_differs' END AS finding
FROM sent FULL JOIN held USING (tank_id, server_date_time, analog_in1)
WHERE n IS DISTINCT FROM m AND server_date_time >= TIMESTAMP '{RETAINED_SINCE}'
"""
