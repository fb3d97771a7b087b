"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Operators that annotate rows return the input
columns followed by their output columns; an input column with the same name as an output is replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
