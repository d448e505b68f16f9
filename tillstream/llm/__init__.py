"""Operators that turn a document corpus into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their tasks, so that a
# cluster needs no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
