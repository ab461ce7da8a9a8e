"""As-of lookups by sorting targets in among the points, never by pairing them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.clock import to_calendar_date
from ullage.operators.slicing import (
    DensityProfile,
    SliceConfig,
    SliceTransform,
    choose_common_slicing,
    measure_density,
)
from ullage.operators.smoothing import Decay, narrow_slicing, smooth_slices
from ullage.schema import DATE_COL, TANK_COL, TIME_COL

TARGET = "target"
MATCHED_TIME = "matched_time"
IS_CANDIDATE = "is_candidate"

_ROLE_AGGS = {"_is_point": F.bool_or, "_is_target": F.bool_or}


def match_nearest(
    targets: DataFrame,
    points: DataFrame,
    columns: Sequence[str],
    *,
    forward: bool,
    same_day: bool,
    density: DensityProfile | None = None,
) -> DataFrame:
    """Give each row of ``targets`` the ``matched_time`` and ``columns`` of its nearest point.

    That is the tank's first point at or after ``target`` when looking ``forward``, else its last
    point at or before. Rows without a match, a tank or a target get nulls. ``points`` has one row
    per tank and time. Equal targets are looked up once, however popular they are. A ``density``
    that covers both sides saves the job that would measure it.
    """

    def match(rows: DataFrame, slicing: SliceConfig) -> DataFrame:
        timeline = slicing.collapse(
            rows, merges={**_ROLE_AGGS, **dict.fromkeys(columns, F.max)}
        )
        return _match_on_timeline(timeline, slicing, columns, forward, same_day)

    mixed = _union_points_and_targets(points, targets)
    matches = (density or measure_density(mixed)).apply(mixed, match)
    return targets.join(matches, [TANK_COL, TARGET], "left")


def match_smoothed(
    targets: DataFrame,
    totals: DataFrame,
    decays: Mapping[str, Decay],
    *,
    forward: bool,
    same_day: bool,
) -> DataFrame:
    """As :func:`match_nearest`, for the unrounded decayed means of readings that carry ``totals``.

    Targets join the series as rows without weight, so one shuffle and one sort serve both the
    smoothing and the lookup. Where no day bears on another, the tank-days that nobody asked about
    are dropped before the sort and, if the others are few enough to broadcast, before the shuffle.
    """
    summed = {
        name: F.sum for decay in decays.values() for name in (decay.total, decay.count)
    }
    mixed = _union_points_and_targets(totals, targets)
    slicing = narrow_slicing(choose_common_slicing(mixed), decays)
    # Always true. It keeps both columns in every use of the timeline, which can then share a scan.
    has_role = F.col("_is_point") | F.col("_is_target")
    timeline = slicing.collapse(mixed, merges={**_ROLE_AGGS, **summed}).where(has_role)
    if same_day and all(decay.restart_daily for decay in decays.values()):
        asked = targets.select(
            TANK_COL, to_calendar_date(TARGET).alias(DATE_COL)
        ).distinct()
        timeline = timeline.join(
            slicing.gather(slicing.slices_of(asked)), slicing.keys, "semi"
        )
    smoothed = smooth_slices(timeline, slicing, decays)
    matches = _match_on_timeline(smoothed, slicing, list(decays), forward, same_day)
    return targets.join(matches, [TANK_COL, TARGET], "left")


def evaluate_at_candidates(
    targets: DataFrame, points: DataFrame, density: DensityProfile, step: SliceTransform
) -> DataFrame:
    """Run ``step`` on all points, and keep those at which looking back from a target can end.

    Those are the last point at or before each target, and the last of each slice. Only they need
    to be shuffled again for the lookup. The step has to pass the column ``is_candidate`` through.
    """

    def run(rows: DataFrame, slicing: SliceConfig) -> DataFrame:
        following = F.lead("_is_point").over(
            slicing.window(TIME_COL, F.desc_nulls_last("_is_point"))
        )
        marked = slicing.partition(rows).withColumn(IS_CANDIDATE, following.isNull())
        return step(marked.where("_is_point").drop(*_ROLE_AGGS), slicing).where(
            IS_CANDIDATE
        )

    return density.apply(
        _union_points_and_targets(points, targets.select(TANK_COL, TARGET).distinct()),
        run,
    ).drop(IS_CANDIDATE)


def _union_points_and_targets(points: DataFrame, targets: DataFrame) -> DataFrame:
    asked = targets.select(
        TANK_COL, F.col(TARGET).alias(TIME_COL), F.lit(True).alias("_is_target")
    )
    marked = points.withColumn("_is_point", F.lit(True))
    return marked.unionByName(asked.dropna(), allowMissingColumns=True)


def _match_on_timeline(
    timeline: DataFrame,
    slicing: SliceConfig,
    columns: Sequence[str],
    forward: bool,
    same_day: bool,
) -> DataFrame:
    """``timeline`` has one row per tank and time at which there is a point, a target or both."""
    along = slicing.window()
    point = F.when(
        F.col("_is_point"), F.struct(F.col(TIME_COL).alias(MATCHED_TIME), *columns)
    )
    if forward:
        nearest = F.coalesce("_point", F.expr("lead(_point) ignore nulls").over(along))
        at_rim = F.lag(TIME_COL).over(along).isNull()
    else:
        nearest = F.last("_point", ignorenulls=True).over(along)
        at_rim = F.lead(TIME_COL).over(along).isNull()

    crosses_slices = slicing.splits_days or not same_day
    needed = F.col("_is_target") | at_rim if crosses_slices else F.col("_is_target")
    found = (
        timeline.withColumn("_point", point)
        .withColumns({"_nearest": nearest, "_needed": needed})
        .where("_needed")
        .select(*slicing.keys, TIME_COL, "_nearest")
    )
    if crosses_slices:
        found = _match_across_slices(found, slicing, forward, same_day)
    return found.select(TANK_COL, F.col(TIME_COL).alias(TARGET), "_nearest.*")


def _match_across_slices(
    found: DataFrame, slicing: SliceConfig, forward: bool, same_day: bool
) -> DataFrame:
    """Give targets without a match in their own slice the nearest point of another slice."""
    direction, outermost = (F.desc, F.min_by) if forward else (F.asc, F.max_by)
    slices_passed = (
        Window.partitionBy(*([TANK_COL, DATE_COL] if same_day else [TANK_COL]))
        .orderBy(*map(direction, slicing.keys[1:]))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Both uses below read this small shuffle, instead of each sorting the whole series again.
    found = found.repartition(TANK_COL, TIME_COL)
    beyond = (
        found.groupBy(*slicing.keys)
        .agg(outermost("_nearest", TIME_COL).alias("_edge"))
        .select(
            *slicing.keys, F.last("_edge", True).over(slices_passed).alias("_beyond")
        )
    )
    return found.join(beyond, slicing.keys).withColumn(
        "_nearest", F.coalesce("_nearest", "_beyond")
    )
