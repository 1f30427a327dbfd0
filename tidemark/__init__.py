"""Tidemark: exchange market data on Apache Spark.

Raw API responses are ingested into five tables, which feed valuations, order book and candle
analytics, audits and models. See ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few NumPy helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
