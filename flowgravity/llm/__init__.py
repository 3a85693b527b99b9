"""Operators that prepare text corpora for training language models.

Task code is pickled by value, so executors need its third-party dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
