"""An incrementally updated table of daily closing levels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.analytics.stock import compute_day_totals
from ullage.functions.clock import (
    DateTimeLike,
    to_calendar_date,
    has_four_digit_year,
    to_datetime,
    timestamp_ntz_lit,
)
from ullage.functions.columns import all_not_null, row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel, level_from_weights
from ullage.jobs.maintenance import apply_corrections
from ullage.operators.joins import prefilter
from ullage.schema import DATE_COL, TANK_COL, TIME_COL
from ullage.sources.staging import Transaction, changing, read_progress
from ullage.sources.tables import Table, collect_distinct_dates, filter_by_dates
from ullage.sources.workspace import cached, materialize

_KEY_COLUMNS = [TANK_COL, DATE_COL]
_HIGH_WATERMARK_KEY = "read through"
_SCHEMA = f"{TANK_COL} bigint, {DATE_COL} date, readings bigint, closing_level double"


class ClosingLevels:
    """The closing level per tank-day. A changed day is recomputed from all of its readings."""

    def __init__(
        self, spark: SparkSession, path: str, model: LevelModel = STANDARD_MODEL
    ):
        self.model = model
        self.table = Table(spark, path, _SCHEMA, DATE_COL)

    def read_through(self) -> datetime | None:
        """Return the inclusive ``stored_at`` high watermark, or None if it is not set yet."""
        watermark = read_progress(self.table).get(_HIGH_WATERMARK_KEY)
        return to_datetime(watermark) if watermark else None

    def refresh(self, readings: DataFrame, until: DateTimeLike | None = None) -> None:
        """Recompute the tank-days with rows stored or corrected since the last refresh.

        Rows stored at or after ``until`` are deferred to the next refresh. If the store is being
        written concurrently, pass a timestamp that its writer is guaranteed to have passed.
        """
        cutoff = (
            None if until is None else to_datetime(until) - timedelta(microseconds=1)
        )
        with changing(self.table) as txn:
            if watermark := self.read_through():
                self._catch_up(txn, readings, watermark, cutoff)
            else:
                self._take_all(txn, readings, cutoff)

    def restate(self, readings: DataFrame, changed_rows: DataFrame) -> None:
        """Recompute the tank-days in ``changed_rows``, regardless of the high watermark."""
        with changing(self.table) as txn:
            self._redo(txn, readings, changed_rows)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read().select(self.table.schema.names)

    def _take_all(
        self, txn: Transaction, readings: DataFrame, cutoff: datetime | None
    ) -> None:
        """Run the initial load in one pass, skipping change detection as every tank-day is new."""
        # Rows without a tank or a valid timestamp yield no level but still advance the watermark.
        valid_time = F.when(has_four_digit_year(F.col(TIME_COL)), F.col(TIME_COL))
        snapshot = _filter_stored_through(readings, cutoff).withColumn(
            TIME_COL, valid_time
        )
        with cached(
            compute_day_totals(
                snapshot, self.model, F.max("stored_at").alias("stored_at")
            )
        ) as totals:
            if cutoff := cutoff or _get_max_stored_at(totals):
                self._write(txn, totals.where(all_not_null(*_KEY_COLUMNS)))
                txn.record(_HIGH_WATERMARK_KEY, cutoff.isoformat())

    def _catch_up(
        self,
        txn: Transaction,
        readings: DataFrame,
        watermark: datetime,
        cutoff: datetime | None,
    ) -> None:
        is_new = F.col("stored_at") > timestamp_ntz_lit(watermark)
        cutoff = cutoff or _get_max_stored_at(readings.where(is_new))
        if cutoff is not None and cutoff > watermark:
            snapshot = _filter_stored_through(readings, cutoff)
            self._redo(txn, snapshot, snapshot.where(is_new))
            txn.record(_HIGH_WATERMARK_KEY, cutoff.isoformat())

    def _redo(
        self, txn: Transaction, readings: DataFrame, changed_rows: DataFrame
    ) -> None:
        with cached(
            changed_rows.select(
                TANK_COL, to_calendar_date(TIME_COL).alias(DATE_COL)
            ).distinct()
        ) as changed_keys:
            candidates = filter_by_dates(
                readings, TIME_COL, collect_distinct_dates(changed_keys, DATE_COL)
            ).withColumn(DATE_COL, to_calendar_date(TIME_COL))
            totals = compute_day_totals(
                prefilter(candidates, changed_keys, _KEY_COLUMNS), self.model
            ).join(changed_keys, _KEY_COLUMNS)
            self._write(txn, totals)

    def _write(self, txn: Transaction, totals: DataFrame) -> None:
        txn.upsert(
            self.table,
            totals.withColumn("closing_level", level_from_weights()),
            _KEY_COLUMNS,
        )


def _filter_stored_through(readings: DataFrame, cutoff: datetime | None) -> DataFrame:
    stored_at = F.col("stored_at")
    return readings.where(
        stored_at <= timestamp_ntz_lit(cutoff) if cutoff else stored_at.isNotNull()
    )


def _get_max_stored_at(df: DataFrame) -> datetime | None:
    return df.agg(F.max("stored_at")).first()[0]


def compare_runs(first_run: DataFrame, second_run: DataFrame) -> DataFrame:
    """Return the second run's rows with their ``first_run_level`` and change ``status``."""
    baseline = first_run.toDF(*_KEY_COLUMNS, "first_readings", "first_run_level")
    status = (
        F.when(F.isnull("first_readings"), "new")
        .when(F.col("first_readings") == F.col("readings"), "kept")
        .otherwise("refreshed")
    )
    return (
        second_run.join(baseline, _KEY_COLUMNS, "left")
        .withColumn("status", status)
        .drop("first_readings")
    )


def correct_and_restate(
    store: Table, closing_levels: ClosingLevels, workbook_rows: DataFrame
) -> DataFrame:
    """Apply re-exported workbooks to the store and its closing levels. Returns every tank-day with
    its number of ``corrections``, and its reading count and closing level before and after.

    Days with only no-op corrections are also recomputed, so a run interrupted between the two
    table updates is completed by the next run.
    """
    levels_before = materialize(closing_levels.read(), "closing-levels-before")
    corrections = apply_corrections(store, workbook_rows)
    closing_levels.restate(store.read(), corrections)
    correction_counts = corrections.groupBy(
        TANK_COL, to_calendar_date(TIME_COL).alias(DATE_COL)
    ).agg(row_count("corrections"))
    count_columns = ["corrections", "readings_before", "readings_after"]
    return (
        closing_levels.read()
        .toDF(*_KEY_COLUMNS, "readings_after", "closing_after")
        .join(
            levels_before.toDF(*_KEY_COLUMNS, "readings_before", "closing_before"),
            _KEY_COLUMNS,
            "left",
        )
        .join(correction_counts, _KEY_COLUMNS, "left")
        .fillna(0, count_columns)
        .select(*_KEY_COLUMNS, *count_columns, "closing_before", "closing_after")
    )
