"""Fit per-tank calibration curves and sensor drift from manual measurements."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.analytics.sensors import filter_plausible_checks
from ullage.analytics.tank_curves import CURVE_ID
from ullage.functions.calibration import STANDARD_KNOTS, Knots, knot_weights, liters_of
from ullage.functions.clock import (
    DAY_S,
    DateTimeLike,
    to_calendar_date,
    seconds_between,
    timestamp_ntz_lit,
)
from ullage.functions.columns import round_for_report, row_count
from ullage.models.ridge import fit_ridge
from ullage.operators.batches import Arrays, map_groups
from ullage.schema import TABLE_SCHEMAS, TANK_COL, VOLTAGE_COL
from ullage.sources.staging import overwrite
from ullage.sources.tables import Table


def fit_knots(
    checks: DataFrame, prior: Knots = STANDARD_KNOTS, penalty: float = 0.1
) -> DataFrame:
    """Fit each tank's liters at the knot voltages by least squares, regularised towards ``prior``.

    The result has the knot table schema, with the tank as ``curve_id``, plus a ``checks`` count.
    """
    valid_checks = filter_plausible_checks(checks, VOLTAGE_COL)
    shift_cols = [f"shift_{voltage}" for voltage, _ in prior]
    weights = dict(
        zip(shift_cols, knot_weights(F.col(VOLTAGE_COL), prior), strict=True)
    )
    residual = F.col("measured_liters") - liters_of(F.col(VOLTAGE_COL), prior)
    design_matrix = valid_checks.withColumns({**weights, "miss": residual})
    shifts = fit_ridge(
        design_matrix,
        [TANK_COL],
        {name: F.col(name) for name in shift_cols},
        F.col("miss"),
        penalty,
    )
    knots = [
        F.struct(
            F.lit(voltage).alias(VOLTAGE_COL),
            round_for_report(F.col(name) + liters, 3).alias("liters"),
        )
        for name, (voltage, liters) in zip(shift_cols, prior, strict=True)
    ]
    return shifts.join(
        valid_checks.groupBy(TANK_COL).agg(row_count("checks")), TANK_COL
    ).select(F.col(TANK_COL).alias(CURVE_ID), F.inline(F.array(*knots)), "checks")


def write_fitted_knots(
    checks: DataFrame, path: str, prior: Knots = STANDARD_KNOTS
) -> DataFrame:
    """Write the output of :func:`fit_knots` to a table and return it pivoted to one row per tank."""
    table = Table(
        checks.sparkSession,
        path,
        f"{TABLE_SCHEMAS['calibration_knots']}, checks bigint",
    )
    pivot_aggs = [
        F.max(F.when(F.col(VOLTAGE_COL) == voltage, F.col("liters"))).alias(
            f"liters_{voltage}"
        )
        for voltage, _ in prior
    ]
    knots = overwrite(table, fit_knots(checks, prior))
    return knots.groupBy(F.col(CURVE_ID).alias(TANK_COL), "checks").agg(*pivot_aggs)


def fit_monotone(checks: DataFrame) -> DataFrame:
    """Fit liters per tank and checked voltage by isotonic regression, non-increasing in voltage.

    Checks are pre-aggregated by voltage, so the sensor's range bounds a tank's rows in one task.
    """
    totals = (
        filter_plausible_checks(checks, VOLTAGE_COL)
        .groupBy(TANK_COL, VOLTAGE_COL)
        .agg(row_count("checks"), F.sum("measured_liters").alias("liters_sum"))
    )

    def fit_groups(columns: Arrays, bounds: np.ndarray) -> Arrays:
        liters = columns["liters_sum"].tolist()
        counts = columns["checks"].tolist()
        fitted = [
            _pool_adjacent_violators(liters[start:end], counts[start:end])
            for start, end in pairwise(bounds)
        ]
        return {**columns, "fitted_liters": np.concatenate(fitted)}

    schema = (
        f"{TANK_COL} bigint, {VOLTAGE_COL} int, checks bigint, fitted_liters double"
    )
    return map_groups(totals, [TANK_COL], [VOLTAGE_COL], fit_groups, schema)


def fit_drift(
    checks: DataFrame,
    origin: DateTimeLike,
    knots: Knots = STANDARD_KNOTS,
    min_checks: int = 5,
) -> DataFrame:
    """Fit a per-tank linear regression of calibrated minus measured liters on days since
    ``origin``. Tanks with too few checks, or with checks on only one day, are excluded.
    """
    error = liters_of(F.col(VOLTAGE_COL), knots) - F.col("measured_liters")
    elapsed_days = seconds_between(timestamp_ntz_lit(origin), "checked_at") / DAY_S
    return (
        filter_plausible_checks(checks, "checked_at", VOLTAGE_COL)
        .groupBy(TANK_COL)
        .agg(
            row_count("checks"),
            round_for_report(F.regr_slope(error, elapsed_days), 4).alias(
                "drift_per_day"
            ),
            round_for_report(F.regr_intercept(error, elapsed_days), 4).alias(
                "offset_liters"
            ),
            (
                to_calendar_date(F.min("checked_at"))
                < to_calendar_date(F.max("checked_at"))
            ).alias("spans_days"),
        )
        .where((F.col("checks") >= min_checks) & F.col("spans_days"))
        .drop("spans_days")
    )


def _pool_adjacent_violators(totals: list[float], counts: list[int]) -> np.ndarray:
    """Pool adjacent violators (PAVA): merge adjacent blocks until their means are non-increasing."""
    blocks = []
    for total, count in zip(totals, counts, strict=True):
        block = (total, count, 1)
        while blocks and blocks[-1][0] / blocks[-1][1] < block[0] / block[1]:
            block = tuple(map(sum, zip(blocks.pop(), block, strict=True)))
        blocks.append(block)
    return np.repeat(
        [total / count for total, count, _ in blocks], [size for *_, size in blocks]
    )
