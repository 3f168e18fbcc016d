"""Dense linear algebra kernels that Spark tasks run on blocks of bounded size.

These modules are pickled by value, so executors need NumPy and Arrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
