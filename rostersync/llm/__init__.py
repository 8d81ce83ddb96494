"""Operators that prepare text for training language models, over plain DataFrames.

Each module holds one operator; ``jobs`` runs them over the tables of a folder.
Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's code with them, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
