"""Small dense linear algebra kernels that run inside Spark tasks, on one network or one model at a time.

These modules are pickled by value with each task, so executors need NumPy and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
