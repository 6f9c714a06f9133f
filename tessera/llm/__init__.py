"""Operators that prepare text corpora for language-model training.

Each module holds one operator, its parameters and the job that applies it to
a source folder. Functions that run inside tasks travel with the job by value,
so executors need the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
