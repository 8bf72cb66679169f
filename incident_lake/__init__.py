"""Spark jobs for highway incident data, map images of incident locations and casualty prediction models."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so executors need NumPy and Arrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
