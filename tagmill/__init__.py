"""Loads XML deliveries into raw, flat and staging tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle UDF helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
