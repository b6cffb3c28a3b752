"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the tables of a data folder.  Functions that run inside Python workers
are shipped with the query, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
