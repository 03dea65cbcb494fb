"""Exchange-rate ingestion, marts, alerts and risk analytics on Apache Spark.

Rates are quoted in pesos per unit of foreign currency, so a higher rate means a weaker peso.
"""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run in Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
