"""Naive reference implementations of voltage-to-liters conversion and level smoothing."""

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime

import numpy as np

Points = dict[datetime, list[float]]


def liters(voltage: int) -> float:
    """Convert a voltage to liters using the standard calibration curve."""
    return float(np.interp(voltage, [477, 2561, 4464, 5836], [70, 40, 20, 0]))


def group_by_tank_day(readings: Iterable[tuple]) -> dict[tuple[int, date], Points]:
    """Convert readings to liters and group them by tank and day, then by ascending timestamp."""
    tank_days = defaultdict(lambda: defaultdict(list))
    for tank_id, ts, voltage, *_ in sorted(readings):
        tank_days[tank_id, ts.date()][ts].append(liters(voltage))
    return {key: dict(points) for key, points in tank_days.items()}


def exponential_weighted_mean(
    points: Points, as_of: datetime, time_constant_s: float = 3600
) -> float:
    """Return the mean liters up to ``as_of``, with weights that decay exponentially with age."""
    weighted = [
        (value, math.exp((ts - as_of).total_seconds() / time_constant_s))
        for ts, values in points.items()
        if ts <= as_of
        for value in values
    ]
    return sum(value * weight for value, weight in weighted) / sum(
        w for _, w in weighted
    )


def levels(points: Points) -> dict[datetime, float]:
    """Return the smoothed level at each timestamp of one tank-day, rounded to two decimals."""
    return {ts: round(exponential_weighted_mean(points, ts), 2) for ts in points}
