"""Keyword indexes, clusters and search-optimised copy for product catalogs, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy and Arrow helpers used inside tasks by value, so the package doesn't have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
