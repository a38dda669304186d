"""Operators that turn crawled pages and documents into a training corpus.

Each operator reads only the columns it is given, so extra input columns never cause name
collisions. IDs are integers.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
