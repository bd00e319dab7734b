"""Sequence-based movie recommendation on Spark: prepare, train, search, evaluate and serve."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
