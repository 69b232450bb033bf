"""Operators that prepare text, pages and embeddings as training data for language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder.  Functions that run inside tasks travel by value, so
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
