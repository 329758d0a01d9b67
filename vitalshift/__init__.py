"""Regime-aware analytics for wearable telemetry, built on Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
