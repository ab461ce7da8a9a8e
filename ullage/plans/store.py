"""Store maintenance queries: exports, merges, corrections, retention and reporting.

Queries that modify a store run on a copy of the readings in the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from ullage.analytics import delivery
from ullage.jobs import exports, maintenance
from ullage.jobs.closing_levels import ClosingLevels, compare_runs, correct_and_restate
from ullage.plans import shared_sql as sql
from ullage.schema import MONTH_COL, READING_COLUMNS
from ullage.sources.datasets import load
from ullage.sources.store import overwrite_store
from ullage.sources.tables import Table
from ullage.sources.workspace import materialize, new_temp_path

EXAMPLE_RANGE = ("2025-01-31 18:00:00", "2025-02-01 06:00:00")
FIRST_REFRESH_UNTIL = "2025-01-08 00:00:00"
FIRST_KEPT_MONTH = 202501


def availability_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's queryable time range, per tank and overall."""
    return delivery.compute_availability(load(spark, data_dir, "fuel_readings"))


AVAILABILITY_RANGE_SQL = f"""
WITH {sql.CALIBRATED_CTES}
SELECT CASE WHEN grouping(tank_id) = 1 THEN 'all' ELSE 'tank' END AS row_kind, tank_id,
       min(server_date_time) AS ready_from, max(server_date_time) AS ready_to, count(*) AS readings,
       count(DISTINCT reading_date) AS days_with_data,
       max(reading_date) - min(reading_date) + 1 - days_with_data AS days_without_data
FROM calibrated GROUP BY ROLLUP (tank_id)
"""


def export_store_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as Parquet partitioned by month, and return the export manifest."""
    readings = load(spark, data_dir, "fuel_readings")
    return exports.export_by_month(readings, new_temp_path(spark, "export"))


EXPORT_STORE_BY_MONTH_SQL = f"""
SELECT {sql.MONTH_EXPR}, count(*) AS readings, count(DISTINCT tank_id) AS tanks,
       min(server_date_time) AS first_time, max(server_date_time) AS last_time,
       sum(analog_in1)::BIGINT AS analog_sum
FROM fuel_readings GROUP BY 1
"""


def read_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw readings for a range that spans a month boundary, using partition pruning."""
    return (
        _create_working_store(spark, data_dir)
        .read_range(*EXAMPLE_RANGE)
        .select(*READING_COLUMNS, MONTH_COL)
    )


READ_TIME_RANGE_SQL = f"""
SELECT tank_id, server_date_time, analog_in1, {sql.MONTH_EXPR} FROM fuel_readings
WHERE server_date_time >= TIMESTAMP '{EXAMPLE_RANGE[0]}'
  AND server_date_time < TIMESTAMP '{EXAMPLE_RANGE[1]}'
"""


def merge_topic_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert topic readings missing from the store, and return counts per tank and day."""
    store = _create_working_store(spark, data_dir)
    maintenance.merge_topic(store, load(spark, data_dir, "sensor_messages"))
    return maintenance.build_merge_report(store)


MERGE_TOPIC_INTO_STORE_SQL = f"""
WITH {sql.MESSAGES_CTES},
held AS (SELECT tank_id, server_date_time, analog_in1 FROM fuel_readings),
lacking AS (SELECT tank_id, server_date_time, analog_in1 FROM good EXCEPT SELECT * FROM held)
SELECT tank_id, CAST(server_date_time AS DATE) AS reading_date, count(*) AS readings,
       count(*) FILTER (is_new) AS inserted, sum(analog_in1)::BIGINT AS analog_sum
FROM (SELECT *, false AS is_new FROM held UNION ALL SELECT *, true FROM lacking)
GROUP BY 1, 2
"""


def upsert_workbook_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-exported workbooks into the store, and return the outcome for each reading."""
    workbook_rows = load(spark, data_dir, "workbook_rows")
    return maintenance.apply_corrections(
        _create_working_store(spark, data_dir), workbook_rows
    )


_WINNERS = f"""{sql.SHEET_ROWS_CTES},
winners AS (
    SELECT * FROM storable QUALIFY row_number() OVER (
        PARTITION BY tank_id, server_date_time ORDER BY workbook_id DESC, row_no DESC
    ) = 1
)"""

UPSERT_WORKBOOK_CORRECTIONS_SQL = f"""
WITH {_WINNERS}
SELECT tank_id, server_date_time, w.analog_in1, count(f.analog_in1) AS replaced_rows,
       CASE WHEN replaced_rows = 0 THEN 'inserted'
            WHEN bool_and(f.analog_in1 = w.analog_in1) THEN 'confirmed'
            ELSE 'corrected' END AS outcome
FROM winners w LEFT JOIN fuel_readings f USING (tank_id, server_date_time)
GROUP BY 1, 2, 3
"""


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the readings, and return the compacted table."""
    readings = load(spark, data_dir, "fuel_readings")
    compacted = exports.write_deduplicated(readings, new_temp_path(spark, "compacted"))
    return compacted.drop(MONTH_COL).withColumnRenamed("stored_at", "first_stored_at")


COMPACT_STORE_SQL = """
SELECT tank_id, server_date_time, analog_in1, min(stored_at) AS first_stored_at, count(*) AS copies,
       count(*) OVER (PARTITION BY tank_id, server_date_time) > 1 AS conflicting
FROM fuel_readings GROUP BY 1, 2, 3
"""


def refresh_closing_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closing levels incrementally in two runs, and report what the second changed."""
    readings = load(spark, data_dir, "fuel_readings")
    closing_levels = ClosingLevels(spark, new_temp_path(spark, "closing-levels"))
    closing_levels.refresh(readings, until=FIRST_REFRESH_UNTIL)
    first_run = materialize(closing_levels.read(), "first-run")
    closing_levels.refresh(readings)
    return compare_runs(first_run, closing_levels.read())


_CLOSINGS = f"""{sql.LITERS}, {sql.SMOOTHING_CTES}
SELECT tank_id, reading_date, sum(readings)::BIGINT AS readings,
       arg_max(fuel_level, server_date_time) AS closing_level
FROM levels GROUP BY 1, 2"""

REFRESH_CLOSING_LEVELS_SQL = f"""
WITH first_run AS (
    WITH readings AS (
        SELECT * FROM fuel_readings WHERE stored_at < TIMESTAMP '{FIRST_REFRESH_UNTIL}'
    ), {_CLOSINGS}
),
both_runs AS (WITH readings AS (SELECT * FROM fuel_readings), {_CLOSINGS})
SELECT b.*, f.closing_level AS first_run_level,
       CASE WHEN f.readings IS NULL THEN 'new' WHEN f.readings = b.readings THEN 'kept'
            ELSE 'refreshed' END AS status
FROM both_runs b LEFT JOIN first_run f USING (tank_id, reading_date)
"""


def restate_levels_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply workbook corrections to the store, and return the closing levels before and after."""
    store = _create_working_store(spark, data_dir)
    closing_levels = ClosingLevels(spark, new_temp_path(spark, "closing-levels"))
    closing_levels.refresh(store.read())
    return correct_and_restate(
        store, closing_levels, load(spark, data_dir, "workbook_rows")
    )


RESTATE_LEVELS_AFTER_CORRECTIONS_SQL = f"""
WITH {_WINNERS},
stored AS (WITH readings AS (SELECT * FROM fuel_readings), {_CLOSINGS}),
corrected AS (
    WITH readings AS (
        SELECT tank_id, server_date_time, analog_in1
        FROM fuel_readings ANTI JOIN winners USING (tank_id, server_date_time)
        UNION ALL SELECT tank_id, server_date_time, analog_in1 FROM winners
    ), {_CLOSINGS}
),
counts AS (
    SELECT tank_id, CAST(server_date_time AS DATE) AS reading_date, count(*) AS corrections
    FROM winners GROUP BY ALL
)
SELECT tank_id, reading_date, coalesce(corrections, 0) AS corrections,
       coalesce(s.readings, 0) AS readings_before, c.readings AS readings_after,
       s.closing_level AS closing_before, c.closing_level AS closing_after
FROM corrected c
LEFT JOIN stored s USING (tank_id, reading_date) LEFT JOIN counts USING (tank_id, reading_date)
"""


def retire_old_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace expired month partitions with archived hourly aggregates, and return the archive."""
    archive = maintenance.open_archive(spark, new_temp_path(spark, "archive"))
    maintenance.retire_months(
        _create_working_store(spark, data_dir), archive, FIRST_KEPT_MONTH
    )
    return archive.read().drop(MONTH_COL)


RETIRE_OLD_MONTHS_SQL = f"""
WITH {sql.CALIBRATED_CTES}
SELECT tank_id, date_trunc('hour', server_date_time) AS hour_start, count(*) AS readings,
       min(analog_in1) AS min_analog, max(analog_in1) AS max_analog, avg(liters) AS mean_liters
FROM (SELECT *, {sql.MONTH_EXPR} FROM calibrated) WHERE yyyymm < {FIRST_KEPT_MONTH} GROUP BY 1, 2
"""


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per tank: how long readings take to become queryable."""
    return delivery.compute_arrival_delays(load(spark, data_dir, "fuel_readings"))


ARRIVAL_DELAY_REPORT_SQL = f"""
WITH delays AS (
    SELECT *, {sql.seconds_between_sql("server_date_time", "stored_at")} AS delay_s FROM fuel_readings
)
SELECT tank_id, count(*) AS readings,
       list(delay_s ORDER BY delay_s)[(count(*) + 1) // 2] AS median_delay_s,
       list(delay_s ORDER BY delay_s)[(99 * count(*) + 99) // 100] AS p99_delay_s,
       max(delay_s) AS max_delay_s, count(*) FILTER (delay_s > 3600) AS over_one_hour,
       count(*) FILTER (stored_at::DATE > server_date_time::DATE) AS after_midnight
FROM delays GROUP BY tank_id
"""


def _create_working_store(spark: SparkSession, data_dir: str) -> Table:
    return overwrite_store(
        load(spark, data_dir, "fuel_readings"), new_temp_path(spark, "store")
    )
