"""NumPy kernels that the corpus operators run on Arrow batches inside Spark tasks.

They are pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
