"""Handle data skew by splitting each tank's series into slices that fit in one task.

Order-dependent operations need each group of rows in one partition. For nearly every tank the
group is a calendar day. A tank is *dense* if any of its days exceeds ``spark.ullage.maxGroupRows``
rows, and its days are split into five-minute slices. If a slice still exceeds the limit it is
*flooded*, and duplicates are pre-aggregated before the shuffle, leaving at most 300,000 distinct
milliseconds. The operators in this package pass one small summary per slice across slice
boundaries, so results never depend on where the boundaries fall.

The row count used to detect dense tanks also determines the number of shuffle partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.functions.clock import DAY_S, HOUR_S, to_calendar_date, time_bucket_index
from ullage.functions.columns import all_not_null
from ullage.operators.tasks import estimate_partition_count, shuffle_by
from ullage.schema import DATE_COL, TANK_COL, TIME_COL

MAX_GROUP_ROWS_SETTING = "spark.ullage.maxGroupRows"
DENSE_TANKS_SETTING = "spark.ullage.denseTanks"
DEFAULT_MAX_GROUP_ROWS = 300_000
DENSE_SLICE_S = 300
MAX_LISTED_TANKS = 10_000

SLICE = "slice_start_s"

ColumnAggregates = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class SliceConfig:
    """Maximum slice width in seconds, and whether slices may be flooded with duplicates.

    Slices of ``dense_tanks`` are capped at five minutes. ``partitions`` is the number of shuffle
    partitions for all slices; if it is None, the session default applies.
    """

    width_s: int = DAY_S
    flooded: bool = False
    dense_tanks: tuple[int, ...] = ()
    partitions: int | None = None

    @property
    def splits_days(self) -> bool:
        """Whether a tank-day is split into multiple slices."""
        return self.width_s < DAY_S or bool(self.dense_tanks)

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a slice. They also order the slices within a tank."""
        return [TANK_COL, DATE_COL, SLICE] if self.splits_days else [TANK_COL, DATE_COL]

    @property
    def start_s(self) -> Column:
        """The start of a row's slice, in seconds since midnight."""
        return F.col(SLICE) if self.splits_days else F.lit(0)

    def no_wider_than(self, max_width_s: float) -> Self:
        """Return a copy whose slice width is at most ``max_width_s`` and divides a day evenly."""
        widths = range(int(min(max_width_s, self.width_s)), 0, -1)
        return replace(
            self, width_s=next(width for width in widths if DAY_S % width == 0)
        )

    def window(self, *sort_cols: Column | str) -> WindowSpec:
        """Return a window partitioned by slice, ordered by time by default."""
        return Window.partitionBy(*self.keys).orderBy(*(sort_cols or [TIME_COL]))

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the slice key columns and drop rows with a null key or timestamp."""
        keys = {DATE_COL: to_calendar_date(TIME_COL)}
        if self.splits_days:
            width_s = self._own_width_s()
            keys[SLICE] = (time_bucket_index(TIME_COL, width_s) * width_s % DAY_S).cast(
                "int"
            )
        return df.withColumns(keys).where(all_not_null(*self.keys, TIME_COL))

    def slices_of(self, tank_days: DataFrame) -> DataFrame:
        """Expand each tank-day into one row per slice."""
        starts = F.sequence(F.lit(0), F.lit(DAY_S - 1), self._own_width_s())
        return (
            tank_days.withColumn(SLICE, F.explode(starts))
            if self.splits_days
            else tank_days
        )

    def partition(self, df: DataFrame) -> DataFrame:
        """Add the slice keys and repartition by them."""
        return self.gather(self.with_keys(df))

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the slice keys, which must already be present."""
        return shuffle_by(df, self.keys, self.partitions)

    def collapse(
        self,
        df: DataFrame,
        group_cols: Sequence[str] = (TIME_COL,),
        merges: ColumnAggregates | None = None,
    ) -> DataFrame:
        """Aggregate to one row per tank and ``group_cols``, partitioned by slice.

        ``merges`` maps each value column to an aggregate function. The function may be applied
        twice, so it must be able to merge its own partial results, like ``F.sum`` or ``F.min``.
        """
        merges = merges or {}

        def aggregate(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
            if not merges:
                return input_df.select(*keys, *group_cols).distinct()
            return input_df.groupBy(*keys, *group_cols).agg(*build_agg_columns(merges))

        projected_df = df.select(TANK_COL, *group_cols, *merges)
        if self.flooded and self.dense_tanks and self.partitions:
            # On large inputs, an extra scan is cheaper than shuffling the non-dense tanks twice.
            dense_df = aggregate(projected_df.where(self._is_dense()), [TANK_COL])
            projected_df = projected_df.where(~self._is_dense()).unionByName(dense_df)
        elif self.flooded:
            projected_df = aggregate(projected_df, [TANK_COL])
        return aggregate(self.partition(projected_df), self.keys)

    def _is_dense(self) -> Column:
        return F.col(TANK_COL).isin(list(self.dense_tanks))

    def _own_width_s(self) -> Column:
        return F.when(self._is_dense(), min(self.width_s, DENSE_SLICE_S)).otherwise(
            self.width_s
        )


SliceTransform = Callable[[DataFrame, SliceConfig], DataFrame]


@dataclass(frozen=True)
class DensityProfile:
    """Which tanks are dense, and whether any of their slices may be flooded.

    ``dense_partitions`` and ``other_partitions`` are the partition counts for dense and other tanks.
    """

    dense_tanks: tuple[int, ...] = ()
    all_dense: bool = False
    flooded: bool = True
    dense_partitions: int | None = None
    other_partitions: int | None = None

    @property
    def partitions(self) -> int | None:
        """The combined partition count for all tanks."""
        return (self.dense_partitions or 0) + (self.other_partitions or 0) or None

    def apply(self, df: DataFrame, transform: SliceTransform) -> DataFrame:
        """Apply ``transform`` to dense and non-dense tanks separately, each with its own slicing."""

        def transform_subset(subset_df: DataFrame, *, dense: bool) -> DataFrame:
            if dense:
                slicing = SliceConfig(
                    DENSE_SLICE_S, self.flooded, partitions=self.dense_partitions
                )
            else:
                slicing = SliceConfig(partitions=self.other_partitions)
            return transform(subset_df, slicing).drop(SLICE)

        if not self.dense_tanks:
            return transform_subset(df, dense=self.all_dense)
        is_dense = F.col(TANK_COL).isin(list(self.dense_tanks))
        non_dense_df = transform_subset(df.where(~is_dense), dense=False)
        return non_dense_df.unionByName(
            transform_subset(df.where(is_dense), dense=True)
        )


def apply_in_slices(df: DataFrame, transform: SliceTransform) -> DataFrame:
    """Apply the per-tank ``transform(df, slicing)``, with slices sized to each tank's density."""
    return measure_density(df).apply(df, transform)


def measure_density(df: DataFrame) -> DensityProfile:
    """Run a count job to detect dense tanks and, if there are any, count their rows per slice.

    Above ``MAX_LISTED_TANKS`` dense tanks, every tank is treated as dense. To skip the count jobs,
    set ``spark.ullage.denseTanks`` to the known dense tanks, or to an empty string if there are
    none. The partition count then falls back to the session default.
    """
    spark = df.sparkSession
    configured_tanks = spark.conf.get(DENSE_TANKS_SETTING, None)
    if configured_tanks is not None:
        return DensityProfile(
            tuple(map(int, configured_tanks.replace(",", " ").split()))
        )

    tank_stats, total_rows = _find_dense_tanks(
        df.groupBy(TANK_COL, to_calendar_date(TIME_COL)).count()
    )
    dense_tanks = sorted(row[TANK_COL] for row in tank_stats)
    if not dense_tanks:
        return DensityProfile(
            other_partitions=estimate_partition_count(spark, total_rows)
        )
    if len(dense_tanks) > MAX_LISTED_TANKS:
        return DensityProfile(
            all_dense=True, dense_partitions=estimate_partition_count(spark, total_rows)
        )

    slice_hash = F.when(
        F.col(TANK_COL).isin(dense_tanks),
        F.xxhash64(TANK_COL, time_bucket_index(TIME_COL, DENSE_SLICE_S)),
    )
    slice_counts = df.groupBy(slice_hash.alias(SLICE)).count()
    is_dense = F.isnotnull(SLICE)
    all_dense, flooded, dense_rows = slice_counts.agg(
        F.every(is_dense),
        F.bool_or(is_dense & (F.col("count") > get_max_group_rows(spark))),
        F.sum(F.when(is_dense, F.col("count"))),
    ).first()
    partitions = (
        estimate_partition_count(spark, count)
        for count in (dense_rows, total_rows - dense_rows)
    )
    return DensityProfile(
        () if all_dense else tuple(dense_tanks), all_dense, flooded, *partitions
    )


def choose_common_slicing(df: DataFrame) -> SliceConfig:
    """Choose one slice config for all tanks, so that a plan scans its input only once.

    This costs one count scan, or none if ``spark.ullage.denseTanks`` is set. An hour over the row
    limit is treated as flooded, since counting per slice would shuffle nearly every row. If the
    input is flooded and too large for one task, the plan adds a scan for just the dense tanks.
    """
    if df.sparkSession.conf.get(DENSE_TANKS_SETTING, None) is not None:
        dense_tanks = measure_density(df).dense_tanks
        return SliceConfig(flooded=bool(dense_tanks), dense_tanks=dense_tanks)

    max_rows = get_max_group_rows(df.sparkSession)
    hours_per_day = DAY_S // HOUR_S
    peak_hourly_count = F.greatest(
        *(F.count_if(F.col("hour") == hour) for hour in range(hours_per_day))
    )
    daily_counts = (
        df.select(
            TANK_COL,
            to_calendar_date(TIME_COL).alias(DATE_COL),
            (time_bucket_index(TIME_COL, HOUR_S) % hours_per_day).alias("hour"),
        )
        .groupBy(TANK_COL, DATE_COL)
        .agg(F.count("*").alias("count"), peak_hourly_count.alias("peak"))
    )
    tank_stats, total_rows = _find_dense_tanks(
        daily_counts, (F.max("peak") > max_rows).alias("flooded")
    )
    partitions = estimate_partition_count(df.sparkSession, total_rows)
    if len(tank_stats) > MAX_LISTED_TANKS:
        return SliceConfig(DENSE_SLICE_S, flooded=True, partitions=partitions)
    dense_tanks = tuple(sorted(row[TANK_COL] for row in tank_stats))
    return SliceConfig(
        DAY_S, any(row["flooded"] for row in tank_stats), dense_tanks, partitions
    )


def _find_dense_tanks(daily_counts: DataFrame, *facts: Column) -> tuple[list[Row], int]:
    """Return the dense tanks with the extra aggregates in ``facts``, and the total row count.

    The list of tanks may be truncated if it is longer than ``MAX_LISTED_TANKS``.
    """
    dense_tank = F.when(
        F.col("count") > get_max_group_rows(daily_counts.sparkSession), F.col(TANK_COL)
    )
    stats_df = daily_counts.groupBy(dense_tank.alias(TANK_COL)).agg(
        F.sum("count").alias("rows"), *facts
    )
    collected = stats_df.take(MAX_LISTED_TANKS + 2)
    tank_stats = [row for row in collected if row[TANK_COL] is not None]
    if len(tank_stats) > MAX_LISTED_TANKS:
        return tank_stats, daily_counts.agg(F.sum("count")).first()[0]
    return tank_stats, sum(row["rows"] for row in collected)


def build_agg_columns(merges: ColumnAggregates) -> list[Column]:
    """Build one aggregate expression per column, aliased to the column's name."""
    return [agg_func(name).alias(name) for name, agg_func in merges.items()]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a tank-day is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
