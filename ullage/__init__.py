"""Fuel-tank telemetry on Spark: ingest sensor readings, compute fuel levels and run analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
