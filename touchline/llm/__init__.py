"""Operators that turn a raw text corpus into training data: filtering, deduplication, scrubbing and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from touchline import errors

# Pickle this package by value so that its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
