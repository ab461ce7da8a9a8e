"""Tank level model: an exponentially weighted average of calibrated liters since midnight."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ullage.functions.calibration import STANDARD_KNOTS, Knots, liters_of
from ullage.functions.clock import DAY_S, HOUR_S, start_of_day, seconds_between
from ullage.schema import TIME_COL, VOLTAGE_COL

# exp() overflows a double past 709; this leaves headroom to sum any number of readings.
MAX_EXPONENT = 600


@dataclass(frozen=True)
class LevelModel:
    """Calibration curve and exponential smoothing parameters.

    A reading that is ``age`` seconds old has weight ``exp(-age / time_constant_s)``, so the time
    constant is the time to decay to 1/e, not a half-life.
    """

    knots: Knots = STANDARD_KNOTS
    time_constant_s: float = HOUR_S

    def __post_init__(self):
        if not self.time_constant_s >= 1:
            raise ValueError(
                f"the time constant must be 1 s or more, got {self.time_constant_s}"
            )

    def liters(self) -> Column:
        """Convert a reading's voltage to calibrated liters."""
        return liters_of(F.col(VOLTAGE_COL), self.knots)

    def day_weights(self) -> dict[str, Column]:
        """Return a reading's ``weight`` and ``weighted_liters``, relative to the start of its day.

        For any readings from the same day, the ratio of the sums is the level at the latest one.
        Partial sums can be merged in any order, as incremental jobs require.
        """
        if DAY_S / self.time_constant_s > MAX_EXPONENT:
            raise ValueError(
                f"sums over a whole day need a time constant of {DAY_S // MAX_EXPONENT} s or more"
            )
        weight = F.exp(
            seconds_between(start_of_day(TIME_COL), TIME_COL) / self.time_constant_s
        )
        return {"weight": weight, "weighted_liters": weight * self.liters()}


STANDARD_MODEL = LevelModel()


def round_level(liters: Column) -> Column:
    """Round half-even to two decimals, avoiding the per-row decimal allocation of ``bround``.

    Rounding to ten decimals first restores ties lost to floating-point error in a weighted mean.
    """
    return F.rint(F.rint(liters * 1e10) / 1e8) / 100


def level_from_weights() -> Column:
    """Compute the rounded level from summed :meth:`LevelModel.day_weights`."""
    return round_level(F.col("weighted_liters") / F.col("weight"))
