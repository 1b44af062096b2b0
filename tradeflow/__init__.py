"""tradeflow: business-operations analytics for a trading company, on Spark.

Every job is a plain function over DataFrames (see ``tradeflow.operators``),
loaded through ``tradeflow.sources.tables.Tables`` and planned by Catalyst.
``tradeflow.plans.jobs`` holds the ready-to-run entry points that take a
SparkSession and a data folder.

The few functions that run inside Python workers (the grouped pandas steps
of the stateful jobs) are pickled by value, so executors run them without
having this package installed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
