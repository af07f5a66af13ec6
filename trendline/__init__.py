"""Trending-list analytics and digit classification on Spark DataFrames."""

import sys

__version__ = "0.1.0"

# Python tasks (pandas UDFs, grouped maps, streaming state functions) carry
# this package's functions with them by value, so executors need no copy of
# the package on their import path.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
