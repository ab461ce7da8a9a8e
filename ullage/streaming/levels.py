"""Streaming tank levels. Results affected by late-arriving readings are recomputed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.analytics.register import with_reserve
from ullage.analytics.stock import DAY_TOTALS, compute_day_totals
from ullage.functions.clock import to_calendar_date
from ullage.functions.columns import sums
from ullage.functions.level import STANDARD_MODEL, LevelModel, level_from_weights
from ullage.operators.joins import attach
from ullage.operators.runs import find_runs
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.operators.smoothing import (
    POINT_TOTAL_AGGS,
    levels_from_totals,
    with_point_totals,
)
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL
from ullage.sources.staging import Transaction
from ullage.sources.tables import Table
from ullage.sources.workspace import cached
from ullage.streaming.base import StreamJob

REARM_MARGIN_LITERS = 5.0

_POINT_KEY = [TANK_COL, TIME_COL]
_TRANSITION_COLUMNS = [*_POINT_KEY, LEVEL_COL, "low"]
_POINT_FIELDS = f"{TANK_COL} bigint, {TIME_COL} timestamp_ntz"
_CURRENT_LEVEL_SCHEMA = (
    f"{TANK_COL} bigint, {DATE_COL} date, last_time timestamp_ntz, {LEVEL_COL} double, "
    "readings bigint, weight double, weighted_liters double"
)


class CurrentLevels(StreamJob):
    """Maintain one row per tank with the level at its latest reading time.

    Each row stores that day's weighted sums, so a batch never has to scan historical readings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: LevelModel = STANDARD_MODEL
    ):
        super().__init__(spark, folder)
        self.model = model
        self.table = Table(spark, self.folder / "current", _CURRENT_LEVEL_SCHEMA)

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        latest_day_aggs = [
            F.max_by(name, DATE_COL).alias(name)
            for name in (DATE_COL, "last_time", *DAY_TOTALS)
        ]
        current_totals = (
            compute_day_totals(batch, self.model)
            .unionByName(self.table.read().drop(LEVEL_COL))
            .repartition(TANK_COL)
            .groupBy(TANK_COL, DATE_COL)
            .agg(F.max("last_time").alias("last_time"), *sums(*DAY_TOTALS))
            .groupBy(TANK_COL)
            .agg(*latest_day_aggs)
        )
        txn.overwrite(
            self.table, current_totals.withColumn(LEVEL_COL, level_from_weights())
        )

    def read(self) -> DataFrame:
        reading_count = F.col("readings").alias("readings_that_day")
        return self.table.read().select(TANK_COL, "last_time", LEVEL_COL, reading_count)


class LevelCurve(CurrentLevels):
    """Maintain each tank's level at every distinct reading time.

    In-order readings are processed incrementally from the tank's current weighted sums, without
    scanning the curve. Only tank-days with late readings are reloaded, smoothed and rewritten.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: LevelModel = STANDARD_MODEL
    ):
        super().__init__(spark, folder, model)
        schema = (
            f"{_POINT_FIELDS}, readings bigint, liters_sum double, {LEVEL_COL} double"
        )
        self.curve = Table(spark, self.folder / "curve", schema, TIME_COL)

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        self._extend_curve(batch, txn)

    def read(self) -> DataFrame:
        return self.curve.read().select(*_POINT_KEY, "readings", LEVEL_COL)

    def _extend_curve(self, batch: DataFrame, txn: Transaction) -> DataFrame:
        """Stage and return each affected tank-day's points, starting at its earliest new reading."""
        super().absorb(batch, txn)
        is_late = F.col("since") <= F.col("last_time")
        needs_update = F.col(TIME_COL) >= F.col("since")
        affected_days = (
            batch.groupBy(TANK_COL, to_calendar_date(TIME_COL).alias(DATE_COL))
            .agg(F.min(TIME_COL).alias("since"))
            .join(self.table.read().drop(DATE_COL), TANK_COL, "left")
        )
        with cached(affected_days):
            join_on_tank_day = partial(
                attach,
                keys=[TANK_COL, DATE_COL],
                how="inner",
                fact_count=affected_days.count(),
            )
            late_days = affected_days.where(is_late).select(TANK_COL, DATE_COL, "since")
            stored = (
                self.curve.located()
                .read_days_of(late_days, DATE_COL)
                .withColumn(DATE_COL, to_calendar_date(TIME_COL))
            )
            stored = join_on_tank_day(stored, late_days)
            txn.delete(self.curve, stored.where(needs_update), _POINT_KEY)

            # Represent the day's running sums as one point of equivalent weight at its last reading time.
            reading_weight = self.model.day_weights()["weight"]
            prior_totals = (
                affected_days.where(
                    ~is_late & (to_calendar_date("last_time") == F.col(DATE_COL))
                )
                .withColumnRenamed("last_time", TIME_COL)
                .select(
                    *_POINT_KEY,
                    F.col("weight") / reading_weight,
                    F.col("weighted_liters") / reading_weight,
                )
            )
            batch_totals = with_point_totals(batch, self.model.liters()).select(
                *_POINT_KEY, *POINT_TOTAL_AGGS
            )
            totals = batch_totals.union(prior_totals).union(
                stored.select(batch_totals.columns)
            )
            points = levels_from_totals(totals, self.model.time_constant_s)
            new_points = join_on_tank_day(
                points, affected_days.select(TANK_COL, DATE_COL, "since")
            ).where(needs_update)
            return txn.append(self.curve, new_points)


class LowFuelAlerts(LevelCurve):
    """Alert when a tank's level falls below its reserve, suppressing repeats until it recovers.

    The ``turns`` table stores every state transition (alert or recovery). Each tank resumes from
    its latest transition. Only a late reading triggers a replay, which starts at that reading and
    retracts transitions that are no longer valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tanks: DataFrame,
        model: LevelModel = STANDARD_MODEL,
    ):
        super().__init__(spark, folder, model)
        self.tanks = tanks
        schema = f"{_POINT_FIELDS}, {LEVEL_COL} double, low boolean"
        self.turns = Table(spark, self.folder / "turns", schema, TIME_COL)
        self._latest = Table(spark, self.folder / "latest-turns", schema)

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        points = self._extend_curve(batch, txn).select(*_POINT_KEY, LEVEL_COL)
        latest = self._latest.read()
        since = F.col("since")
        affected_tanks = (
            batch.groupBy(TANK_COL)
            .agg(F.min(TIME_COL).alias("since"))
            .join(self.table.read().select(TANK_COL, DATE_COL), TANK_COL, "left")
            .join(latest.select(_POINT_KEY), TANK_COL, "left")
        )
        tank_count, needs_retraction, first_late_day = affected_tanks.agg(
            F.count("*"),
            F.bool_or(since <= F.col(TIME_COL)),
            F.min(
                F.when(
                    to_calendar_date(since) < F.col(DATE_COL), to_calendar_date(since)
                )
            ),
        ).first()
        join_tanks = partial(
            attach,
            facts=affected_tanks.select(TANK_COL, since),
            keys=[TANK_COL],
            fact_count=tank_count,
        )
        filter_to_replay_range = partial(
            join_tanks, how="semi", where=F.col(TIME_COL) >= since
        )

        if first_late_day:
            later_points = filter_to_replay_range(
                self.curve.read_range(first_late_day, datetime.max)
            )
            points = points.union(
                later_points.join(points, _POINT_KEY, "anti").select(points.columns)
            )
        existing = self.turns.located().read() if needs_retraction else latest
        initial_state = _get_latest_transitions(
            join_tanks(existing, how="semi", where=F.col(TIME_COL) < since)
        )
        if needs_retraction:
            txn.delete(self.turns, filter_to_replay_range(existing), _POINT_KEY)

        series = initial_state.unionByName(points, allowMissingColumns=True)
        with cached(
            apply_in_slices(series, self._turns_of).select(_TRANSITION_COLUMNS)
        ) as transitions:
            txn.append(self.turns, filter_to_replay_range(transitions))
            txn.overwrite(
                self._latest,
                join_tanks(latest, how="anti").union(
                    _get_latest_transitions(transitions)
                ),
            )

    def read(self) -> DataFrame:
        return (
            self.turns.read()
            .where("low")
            .select(TANK_COL, F.col(TIME_COL).alias("alert_time"), LEVEL_COL)
        )

    def _turns_of(self, series: DataFrame, slice_config: SliceConfig) -> DataFrame:
        """Return the first point of each low or recovered run, ignoring levels between the thresholds."""
        level = F.col(LEVEL_COL)
        reserve = F.col("reserve_liters")
        is_low = F.when(level < reserve, True).when(
            level >= reserve + REARM_MARGIN_LITERS, False
        )
        classified = (
            with_reserve(slice_config.partition(series), slice_config, self.tanks)
            .withColumns(
                {
                    "low": F.coalesce("low", is_low),
                    "first": F.struct(TIME_COL, LEVEL_COL),
                }
            )
            .where(F.isnotnull("low"))
        )
        runs = find_runs(
            classified, slice_config, labels=["low"], merges={"first": F.min}
        )
        return runs.select(TANK_COL, "first.*", "low")


def _get_latest_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy(TANK_COL).agg(
        *(F.max_by(name, TIME_COL).alias(name) for name in _TRANSITION_COLUMNS[1:])
    )
