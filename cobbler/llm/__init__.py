"""Preparing text for language-model training, one operator per module.

Each module offers a general function on DataFrames and a job of (spark, tables
folder) that applies it to a whole table.  Functions that run inside tasks are
shipped by value, so executors need numpy, pyarrow and the libraries a module
imports, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
