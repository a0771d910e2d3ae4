"""Preparation of training text: filters, de-duplication, archives and sequence packing.

Each module holds one operator on DataFrames. ``lexlink.llm.queries`` applies
the operators to a folder of tables (``documents``, ``pages``, ``benchmark``,
``labels``). Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Python tasks carry the functions of this package, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
