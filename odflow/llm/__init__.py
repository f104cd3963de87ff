"""Preparing text and vectors for training language models, on Spark.

Each module holds one operator: a function of DataFrames. ``queries`` applies
them to whole tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on the executors travel with their task, so executors need
# NumPy, pandas and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
