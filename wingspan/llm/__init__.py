"""Operators that turn a web-scale document collection into training data."""

import sys

from pyspark import cloudpickle

# Tasks carry the operators' functions with them, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
