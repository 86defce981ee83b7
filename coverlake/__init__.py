"""Layered insurance data on Spark: load, clean, normalise, verify, analyse and govern."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
