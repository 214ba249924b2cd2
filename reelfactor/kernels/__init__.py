"""NumPy kernels that process Arrow batches inside Spark tasks.

Kernels are pickled by value, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
