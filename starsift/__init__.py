"""Product-review analytics on Spark: cleaning, similarity, clustering and recommendation."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
