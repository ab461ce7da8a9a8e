"""Workbook backfill queries, including the end-to-end path from cold start to serving requests."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ullage.functions.free_form_times import parse_free_form_time
from ullage.jobs.publishing import backfill_into_folder
from ullage.plans import shared_sql as sql
from ullage.service import FuelLevelService
from ullage.sources.datasets import load
from ullage.sources.workbooks import (
    build_load_report,
    parse_rows,
    read_headers,
    get_rejected_rows,
)
from ullage.sources.workspace import new_temp_path

EXPORT_DAY = date(2025, 2, 4)

_BACKFILLED_LEVELS = f"""{sql.SHEET_ROWS_CTES},
readings AS (SELECT * FROM storable), {sql.LITERS}, {sql.SMOOTHING_CTES}"""


def backfill_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid workbook row as a JSON message and return the topic contents."""
    rows = load(spark, data_dir, "workbook_rows")
    return backfill_into_folder(rows, new_temp_path(spark, "backfill"))


BACKFILL_TO_TOPIC_SQL = f"""
WITH {sql.SHEET_ROWS_CTES}
SELECT workbook_id, row_no, tank_id, {sql.PAYLOAD_EXPR} FROM accepted
"""


def backfill_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill exported and manually entered workbooks, parsing timestamps like ``Jan 7 1:23 PM``.
    A missing year or date defaults to that of the export.
    """
    exported_rows, manual_rows = (
        load(spark, data_dir, name) for name in ("workbook_rows", "typed_workbook_rows")
    )
    parser = partial(parse_free_form_time, today=EXPORT_DAY)
    return backfill_into_folder(
        exported_rows.union(manual_rows), new_temp_path(spark, "backfill"), parser
    )


def backfill_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbook rows rejected by the backfill, with their raw cells and the reason."""
    rows = load(spark, data_dir, "workbook_rows")
    return get_rejected_rows(parse_rows(rows, read_headers(rows)))


BACKFILL_REJECTED_ROWS_SQL = f"""
WITH {sql.SHEET_ROWS_CTES}
SELECT workbook_id, row_no, reason, time_cell, value_cell FROM parsed WHERE reason IS NOT NULL
"""


def backfill_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's status and counts of rows read, accepted and rejected by reason."""
    rows = load(spark, data_dir, "workbook_rows")
    headers = read_headers(rows)
    return build_load_report(headers, parse_rows(rows, headers))


BACKFILL_LOAD_REPORT_SQL = f"""
WITH {sql.SHEET_ROWS_CTES}
SELECT workbook_id,
       CASE WHEN workbook_id NOT IN (SELECT workbook_id FROM sheet) THEN 'no_sheet'
            WHEN workbook_id NOT IN (SELECT workbook_id FROM headers) THEN 'missing_column'
            ELSE 'loaded' END AS status,
       count(row_no) AS rows_read, count(row_no) - count(reason) AS accepted,
       count(*) FILTER (reason = 'blank') AS blank,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (reason = 'bad_value') AS bad_value
FROM (SELECT DISTINCT workbook_id FROM workbook_rows) LEFT JOIN parsed USING (workbook_id)
GROUP BY workbook_id
"""


def backfill_until_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest, calibrate and store the workbooks; return each tank's queryable range."""
    service = FuelLevelService(spark, new_temp_path(spark, "service"))
    service.start(load(spark, data_dir, "workbook_rows"))
    return service.publish_levels()


BACKFILL_UNTIL_READY_SQL = f"""
WITH {_BACKFILLED_LEVELS}
SELECT tank_id, min(server_date_time) AS ready_from, max(server_date_time) AS ready_to,
       sum(readings)::BIGINT AS readings, arg_max(fuel_level, server_date_time) AS last_level
FROM levels GROUP BY tank_id
"""


def cold_start_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the topic, populate the store and serve the logged requests from a cold start."""
    service = FuelLevelService(spark, new_temp_path(spark, "service"))
    return service.serve(
        load(spark, data_dir, "workbook_rows"), load(spark, data_dir, "level_requests")
    )


COLD_START_TO_ANSWERS_SQL = f"""
WITH {_BACKFILLED_LEVELS}, {sql.MATCHES_CTES}
SELECT request_id, {sql.RESPONSE_EXPRS} FROM matches
"""
