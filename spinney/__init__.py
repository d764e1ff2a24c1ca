"""Point clustering and spanning-forest analytics on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value into task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
