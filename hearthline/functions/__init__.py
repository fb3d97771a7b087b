"""Column functions: SQL expressions, and the NumPy helpers that apply a model to Arrow batches."""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
