"""marquee: Spark-native analytics for ticket sales, customers and retail data.

Every public job is a plain function that takes a ``SparkSession`` and the
folder holding the input tables and returns a lazy ``DataFrame``; the
building blocks underneath are ``DataFrame -> DataFrame`` operators and
``Column`` helpers that compose with ``DataFrame.transform``.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs) are
# shipped by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
