"""Market ticker analytics on Spark: raw feed messages to ticks, candles, charts and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need wickline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
