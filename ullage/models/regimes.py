"""Classify points as parked, driving or refuelling using only the readings.

A running engine has two effects: the fuel sloshes, and the sensor reports more often. Spark bins
the points by those features, and a two-component Gaussian mixture is fitted to the small histogram.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ullage.functions.clock import seconds_between
from ullage.functions.columns import clamp, row_median
from ullage.operators.joins import attach
from ullage.operators.neighbours import with_neighbours
from ullage.operators.slicing import SliceConfig
from ullage.operators.steady import REFILL_LITERS
from ullage.schema import TANK_COL, TIME_COL
from ullage.sources.workspace import materialize

PARKED = "parked"
DRIVING = "driving"
REFUELLING = "refuelling"

_NEIGHBOUR_RADIUS = 3
_MIN_ROUGHNESS_LITERS = 0.02
# Both features are log-scaled, clamped to +-8 and binned at 0.25, giving at most 65 * 65 bins.
_FEATURE_LIMIT = 8
_BIN_WIDTH = 0.25
_EM_STEPS = 60


def with_point_features(points: DataFrame, slicing: SliceConfig) -> DataFrame:
    """Add features derived from each point's neighbours on the same day.

    ``gap_s`` and ``change`` are relative to the previous point. ``spacing_s`` and ``roughness`` are
    the typical local gap and change. ``shift`` is a sustained change; ``is_spike`` flags a
    transient one.
    """
    liters = F.col("liters_sum") / F.col("readings")
    offsets = range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1)

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap_s": seconds_between(F.lag(TIME_COL).over(window), TIME_COL),
            "_next_gap_s": seconds_between(TIME_COL, F.lead(TIME_COL).over(window)),
            **{
                f"_at_{_NEIGHBOUR_RADIUS + offset}": F.lead(liters, offset).over(window)
                for offset in offsets
            },
        }

    def liters_at(offset: int) -> Column:
        return F.col(f"_at_{_NEIGHBOUR_RADIUS + offset}")

    change = liters_at(0) - liters_at(-1)
    level_shift = row_median(liters_at(0), liters_at(1), liters_at(2)) - row_median(
        liters_at(-3), liters_at(-2), liters_at(-1)
    )
    is_spike = (
        F.abs(liters_at(0) - row_median(*map(liters_at, range(-2, 3)))) > REFILL_LITERS
    )
    is_shift = (F.abs(level_shift) > REFILL_LITERS) & (
        change * F.signum(level_shift) > REFILL_LITERS / 2
    )
    return with_neighbours(
        points, slicing, build_neighbour_columns, reach=_NEIGHBOUR_RADIUS, same_day=True
    ).select(
        *points.columns,
        "gap_s",
        change.alias("change"),
        F.least("gap_s", "_next_gap_s").alias("spacing_s"),
        row_median(
            *(F.abs(liters_at(i) - liters_at(i - 1)) for i in range(-1, 3))
        ).alias("roughness"),
        F.when(is_shift & ~is_spike, level_shift).alias("shift"),
        is_spike.alias("is_spike"),
    )


def with_regime(point_features: DataFrame) -> DataFrame:
    """Add ``motion`` (parked or driving) and ``regime``, which is refuelling at upward shifts."""
    mean_log_spacing = point_features.groupBy(TANK_COL).agg(
        F.avg(F.log("spacing_s")).alias("usual_pace")
    )
    enriched = attach(
        point_features, materialize(mean_log_spacing, "paces"), [TANK_COL]
    )
    features = [
        clamp(feature, -_FEATURE_LIMIT, _FEATURE_LIMIT)
        for feature in (
            F.log(F.col("roughness") + _MIN_ROUGHNESS_LITERS),
            F.col("usual_pace") - F.log("spacing_s"),
        )
    ]
    bins = [
        (F.rint(feature / _BIN_WIDTH) * _BIN_WIDTH).alias(f"trait_{i}")
        for i, feature in enumerate(features)
    ]
    histogram = np.array(
        sorted(enriched.groupBy(bins).count().dropna().collect())
    ).reshape(-1, 3)

    motion = F.when(_is_driving(histogram, features), DRIVING).otherwise(PARKED)
    regime = F.when(F.col("shift") > 0, REFUELLING).otherwise(F.col("motion"))
    return (
        enriched.withColumn("motion", motion)
        .withColumn("regime", regime)
        .drop("usual_pace")
    )


def _is_driving(histogram: np.ndarray, features: list[Column]) -> Column:
    """Return a driving predicate from a two-component Gaussian mixture with shared variances.

    Expectation-maximisation is initialised by splitting at the mean feature sum, so the second
    component represents driving.
    """
    bins, counts = histogram[:, :-1], histogram[:, -1]
    feature_sums = bins.sum(axis=1)
    if len(np.unique(feature_sums)) < 2:
        return F.lit(False)

    driving_prob = (feature_sums > np.average(feature_sums, weights=counts)).astype(
        float
    )
    for _ in range(_EM_STEPS):
        weights = np.stack([1 - driving_prob, driving_prob]) * counts + 1e-12
        sizes = weights.sum(axis=1)
        means = weights @ bins / sizes[:, None]
        scatter = sum(
            w @ (bins - mean) ** 2 for w, mean in zip(weights, means, strict=True)
        )
        coefs = (means[1] - means[0]) / (scatter / sizes.sum() + _BIN_WIDTH**2)
        intercept = np.log(sizes[1] / sizes[0]) - coefs @ means.mean(axis=0)
        driving_prob = (1 + np.tanh((bins @ coefs + intercept) / 2)) / 2
    return sum(
        float(coef) * feature for coef, feature in zip(coefs, features, strict=True)
    ) > -float(intercept)
