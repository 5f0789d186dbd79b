"""Monthly sales reconciliation and price segmentation for wine shops, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value, so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
