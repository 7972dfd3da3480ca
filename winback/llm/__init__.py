"""Operators that turn a document corpus into training data."""

import sys

from pyspark import cloudpickle

# Code that runs in tasks travels with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
