"""Retail sales analytics and forecasting on Apache Spark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from the DataFrame transformations in
``operators`` and ``models``, the column expressions in ``functions`` and the file I/O in ``sources``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
