"""Operators that prepare text for language-model training.

Each module holds one operator, which takes a DataFrame and column names, and
one job that applies it to a folder of tables.  Functions that run in Python
workers are shipped with their code, so executors need not have this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
