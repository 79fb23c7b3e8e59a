"""Repayment-risk analytics for dated loan tables, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task. Executors then need
# NumPy, pandas and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
