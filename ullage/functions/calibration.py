"""Convert voltage to liters using a piecewise-linear calibration curve."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

Knots = Sequence[tuple[int, float]]

# Standard tank calibration as (voltage, liters): a low voltage means a full tank.
STANDARD_KNOTS: Knots = ((477, 70.0), (2561, 40.0), (4464, 20.0), (5836, 0.0))


def interpolate(x, x0, y0, x1, y1) -> Column:
    """Linearly interpolate the value at ``x`` from two points."""
    return y0 + (x - x0) * (y1 - y0) / (x1 - x0)


def liters_of(voltage: Column, knots: Knots = STANDARD_KNOTS) -> Column:
    """Interpolate liters between adjacent knots, clamping at the ends. A null voltage returns null."""
    knots_desc = _sort_knots_descending(knots)
    segment_liters = [
        interpolate(voltage, *upper, *lower) for upper, lower in pairwise(knots_desc)
    ]
    return _choose_by_segment(
        voltage, knots_desc, [knots_desc[0][1], *segment_liters, knots_desc[-1][1]]
    )


def segment_of(voltage: Column, knots: Knots = STANDARD_KNOTS) -> Column:
    """Return the segment index: 0 at or above the highest knot, ``len(knots)`` at or below the lowest."""
    return _choose_by_segment(
        voltage, _sort_knots_descending(knots), range(len(knots) + 1)
    )


def knot_weights(voltage: Column, knots: Knots = STANDARD_KNOTS) -> list[Column]:
    """Return each knot's interpolation weight at ``voltage``. The weights sum to 1."""
    voltages = [knot_voltage for knot_voltage, _ in knots]
    return [
        liters_of(voltage, [(v, float(v == basis_voltage)) for v in voltages])
        for basis_voltage in voltages
    ]


def _sort_knots_descending(knots: Knots) -> Knots:
    if len(knots) < 2 or len({voltage for voltage, _ in knots}) < len(knots):
        raise ValueError(
            f"a curve needs two or more knots at different voltages, got {knots}"
        )
    return sorted(((voltage, float(liters)) for voltage, liters in knots), reverse=True)


def _choose_by_segment(voltage: Column, knots_desc: Knots, values: Sequence) -> Column:
    case_expr = F.when(voltage >= knots_desc[0][0], values[0])
    for (lower_voltage, _), value in zip(knots_desc[1:], values[1:-1], strict=True):
        case_expr = case_expr.when(voltage > lower_voltage, value)
    return case_expr.when(voltage.isNotNull(), values[-1])
