"""In-place maintenance jobs for the store. Each touches only the affected files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.clock import HOUR_S, to_calendar_date, floor_time
from ullage.functions.columns import row_count, sums
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.functions.payloads import decode_valid_messages
from ullage.operators.joins import fits_broadcast, prefilter
from ullage.schema import (
    DATE_COL,
    MONTH_COL,
    READING_COLUMNS,
    TANK_COL,
    TIME_COL,
    VOLTAGE_COL,
)
from ullage.sources.staging import changing
from ullage.sources.store import to_store_rows
from ullage.sources.tables import STORED_IN_COL, Table
from ullage.sources.workbooks import (
    WORKBOOK_COL,
    get_accepted_rows,
    parse_rows,
    read_headers,
)
from ullage.sources.workspace import cached, materialize

ARCHIVE_SCHEMA = (
    f"{TANK_COL} bigint, hour_start timestamp_ntz, "
    "readings bigint, min_analog int, max_analog int, mean_liters double"
)

_MERGED = "merge"


def find_missing_readings(store: Table, readings: DataFrame) -> DataFrame:
    """Return the distinct readings that are not yet in the store."""
    existing = prefilter(
        store.read_days_of(readings, TIME_COL), readings, READING_COLUMNS
    )
    return (
        readings.select(*READING_COLUMNS, F.lit(False).alias("held"))
        .unionByName(existing.select(*READING_COLUMNS, F.lit(True).alias("held")))
        .groupBy(*READING_COLUMNS)
        .agg(F.bool_or("held").alias("held"))
        .where(~F.col("held"))
    )


def merge_topic(store: Table, messages: DataFrame) -> None:
    """Merge the topic's valid messages into the store, regardless of their block. Append-only."""
    with changing(store) as txn, cached(
        decode_valid_messages(messages).select(*READING_COLUMNS)
    ) as readings:
        txn.append(
            store, to_store_rows(find_missing_readings(store, readings), _MERGED)
        )


def build_merge_report(store: Table) -> DataFrame:
    """Return the row count, number of rows inserted by merges and voltage sum per tank-day."""
    tank_days = store.read().groupBy(
        TANK_COL, to_calendar_date(TIME_COL).alias(DATE_COL)
    )
    return tank_days.agg(
        row_count("readings"),
        F.count_if(F.col("origin") == _MERGED).alias("inserted"),
        F.sum(VOLTAGE_COL).alias("analog_sum"),
    )


def apply_corrections(store: Table, workbook_rows: DataFrame) -> DataFrame:
    """Upsert re-exported readings into the store, keyed by tank and timestamp.

    Exported rows are deduplicated by highest workbook, then highest row number. Returns one row
    per key with its ``replaced_rows`` count and ``outcome``: inserted, confirmed or corrected.
    """
    key_columns = [TANK_COL, TIME_COL]
    corrections = (
        get_accepted_rows(parse_rows(workbook_rows, read_headers(workbook_rows)))
        .where(F.col(VOLTAGE_COL) >= 0)
        .groupBy(key_columns)
        .agg(F.max_by(VOLTAGE_COL, F.struct(WORKBOOK_COL, "row_no")).alias(VOLTAGE_COL))
    )
    is_change = (F.col("outcome") != "confirmed") | (F.col("replaced_rows") > 1)
    with changing(store) as txn:
        with cached(corrections):
            stored = store.located().read_days_of(corrections, TIME_COL)
            report = materialize(
                _classify_corrections(corrections, stored), "corrections"
            )
        with cached(
            report.where(is_change).select(*READING_COLUMNS, "file_nos")
        ) as changes:
            replaced_keys = changes.select(
                *key_columns, F.explode("file_nos").alias("file_no")
            )
            keys_to_delete = replaced_keys.join(
                _with_file_hash(store.files_behind(stored)), "file_no"
            )
            txn.delete(store, keys_to_delete, key_columns, merge_files=False)
            txn.append(store, to_store_rows(changes, "correction"))
    return report.drop("file_nos")


def _classify_corrections(corrections: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each correction's ``replaced_rows``, ``outcome`` and the matched rows' ``file_nos``."""
    stored_counts = (
        _with_file_hash(_prefilter_stored_rows(stored, corrections))
        .groupBy(
            TANK_COL, TIME_COL, F.col(VOLTAGE_COL).alias("held_voltage"), "file_no"
        )
        .agg(row_count("copies"))
    )
    outcome = (
        F.when(F.count("copies") == 0, "inserted")
        .when(F.bool_and(F.col("held_voltage") == F.col(VOLTAGE_COL)), "confirmed")
        .otherwise("corrected")
    )
    return (
        corrections.join(stored_counts, [TANK_COL, TIME_COL], "left")
        .groupBy(*READING_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("copies")).alias("replaced_rows"),
            outcome.alias("outcome"),
            F.collect_set("file_no").alias("file_nos"),
        )
    )


def _prefilter_stored_rows(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Prefilter stored rows by correction key, or by tank-day if the keys cannot be broadcast."""
    stored, corrections = (
        df.withColumn(DATE_COL, to_calendar_date(TIME_COL))
        for df in (stored, corrections)
    )
    key_count, tank_day_count = corrections.agg(
        F.count("*"), F.count_distinct(TANK_COL, DATE_COL)
    ).first()
    if fits_broadcast(corrections, key_count):
        return prefilter(stored, corrections, [TANK_COL, TIME_COL], key_count=key_count)
    return prefilter(
        stored, corrections, [TANK_COL, DATE_COL], key_count=tank_day_count
    )


def _with_file_hash(df: DataFrame) -> DataFrame:
    """Add a hash to shuffle in place of the file name, which is much larger than a reading."""
    return df.withColumn("file_no", F.xxhash64(STORED_IN_COL))


def open_archive(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path`` that holds hourly summaries of archived readings."""
    return Table(spark, path, ARCHIVE_SCHEMA, "hour_start")


def retire_months(
    store: Table, archive: Table, before_month: int, model: LevelModel = STANDARD_MODEL
) -> None:
    """Roll up the store's partitions before ``before_month`` into the archive, then drop them.

    Both steps share one transaction, so if a run is interrupted between them, the store's next
    writer drops the partitions first. Late-arriving readings for an archived month are merged into
    its existing summaries.
    """
    with changing(store) as txn:
        if months := [month for month in store.partitions() if month < before_month]:
            hourly_summaries = _summarise(
                store.read(months), archive.read(months).drop(MONTH_COL), model
            )
            txn.overwrite(archive, hourly_summaries, months)
            txn.drop(store, store.entries(months))


def _summarise(
    readings: DataFrame, summaries: DataFrame, model: LevelModel
) -> DataFrame:
    reading_summaries = readings.select(
        TANK_COL,
        floor_time(TIME_COL, HOUR_S).alias("hour_start"),
        F.lit(1).alias("readings"),
        F.col(VOLTAGE_COL).alias("min_analog"),
        F.col(VOLTAGE_COL).alias("max_analog"),
        model.liters().alias("mean_liters"),
    )
    mean_liters = F.sum(F.col("mean_liters") * F.col("readings")) / F.sum("readings")
    return (
        reading_summaries.unionByName(summaries)
        .groupBy(TANK_COL, "hour_start")
        .agg(
            *sums("readings"),
            F.min("min_analog").alias("min_analog"),
            F.max("max_analog").alias("max_analog"),
            mean_liters.alias("mean_liters"),
        )
    )
