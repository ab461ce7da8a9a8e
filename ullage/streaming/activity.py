"""Streaming aggregations of tank activity: hourly rollups and reporting sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.clock import (
    HOUR_S,
    to_calendar_date,
    floor_time,
    add_seconds,
    timestamp_ntz_lit,
)
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.runs import merge_spans, build_gapless_spans
from ullage.operators.slicing import build_agg_columns
from ullage.schema import TANK_COL, TIME_COL, VOLTAGE_COL
from ullage.sources.staging import Transaction
from ullage.sources.tables import Table
from ullage.streaming.base import StreamJob

_HOURLY_MERGE_AGGS = {
    "readings": F.sum,
    "min_liters": F.min,
    "max_liters": F.max,
    "liters_sum": F.sum,
}
_HOURLY_SCHEMA = (
    f"{TANK_COL} bigint, hour_start timestamp_ntz, "
    "readings bigint, min_liters double, max_liters double, liters_sum double"
)
_SESSION_MERGE_AGGS = {"readings": F.sum, "min_analog": F.min, "max_analog": F.max}
_SESSION_COLUMNS = [TANK_COL, "start_time", "end_time", *_SESSION_MERGE_AGGS]
_SESSION_SCHEMA = (
    f"{TANK_COL} bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "readings bigint, min_analog int, max_analog int"
)


class HourlyRollup(StreamJob):
    """Maintain the reading count and the min, max and mean liters per tank and clock hour."""

    def __init__(
        self, spark: SparkSession, folder: str, model: LevelModel = STANDARD_MODEL
    ):
        super().__init__(spark, folder)
        self.model = model
        self.table = Table(spark, self.folder / "hours", _HOURLY_SCHEMA, "hour_start")

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        key_cols = [TANK_COL, "hour_start"]
        agg_inputs = {
            **dict.fromkeys(_HOURLY_MERGE_AGGS, self.model.liters()),
            "readings": F.lit(1),
        }
        updates_df = (
            batch_df.withColumns(
                {"hour_start": floor_time(TIME_COL, HOUR_S), **agg_inputs}
            )
            .groupBy(key_cols)
            .agg(*build_agg_columns(_HOURLY_MERGE_AGGS))
        )
        existing_df = (
            self.table.located()
            .read_days_of(batch_df, TIME_COL)
            .join(updates_df, key_cols, "semi")
        )
        merged_df = (
            updates_df.union(existing_df.select(updates_df.columns))
            .groupBy(key_cols)
            .agg(*build_agg_columns(_HOURLY_MERGE_AGGS))
        )
        txn.delete(self.table, existing_df, key_cols)
        txn.append(self.table, merged_df)

    def read(self) -> DataFrame:
        mean_liters = (F.col("liters_sum") / F.col("readings")).alias("mean_liters")
        return self.table.read().select(
            TANK_COL, "hour_start", "readings", "min_liters", "max_liters", mean_liters
        )


class ReportingSessions(StreamJob):
    """Sessionize readings at most ``max_gap_s`` apart to identify when an engine was running.

    Each batch is pre-aggregated into short spans, which are merged with each other and with stored
    sessions within the maximum gap. A late reading can therefore merge two existing sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_s: int = 900):
        super().__init__(spark, folder)
        self.max_gap_s = max_gap_s
        self.table = Table(
            spark, self.folder / "sessions", _SESSION_SCHEMA, "start_time"
        )

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        min_date = batch_df.agg(F.min(to_calendar_date(TIME_COL))).first()[0]
        if min_date is None:
            return
        span_options = {"max_gap_s": self.max_gap_s, "merges": _SESSION_MERGE_AGGS}
        agg_inputs = {
            **dict.fromkeys(_SESSION_MERGE_AGGS, F.col(VOLTAGE_COL)),
            "readings": F.lit(1),
        }
        new_spans_df = build_gapless_spans(
            batch_df.withColumns(agg_inputs), **span_options
        )

        lookback_start = add_seconds(F.min(TIME_COL), -self.max_gap_s)
        is_recent = F.col("end_time") >= add_seconds(
            timestamp_ntz_lit(min_date), -self.max_gap_s
        )
        existing_df = (
            self.table.located()
            .read()
            .where(is_recent)
            .join(
                batch_df.groupBy(TANK_COL).agg(lookback_start.alias("reach")), TANK_COL
            )
            .where(F.col("end_time") >= F.col("reach"))
        )
        spans_df = new_spans_df.unionByName(existing_df.select(_SESSION_COLUMNS))
        txn.delete(self.table, existing_df, [TANK_COL, "start_time"])
        # Each side of the union has at most one row per tank and gap interval, so the size of a
        # tank's window partition is bounded by its time range.
        txn.append(
            self.table,
            merge_spans(
                spans_df, [TANK_COL], ["start_time", "end_time"], **span_options
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(_SESSION_COLUMNS)
