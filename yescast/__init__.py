"""Predict which creators will accept a sponsorship invitation using Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the few functions that run on executors by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
