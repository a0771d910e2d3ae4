"""Structured Streaming versions of the jobs that keep their results current."""

import sys

from pyspark import cloudpickle

# Python tasks carry the functions of this package, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
