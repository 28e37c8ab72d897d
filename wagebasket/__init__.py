"""Wage, food price and GDP analytics on Apache Spark.

See :mod:`wagebasket.plans` for all runnable jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize functions that run in Python workers by value, so executors need only
# those functions' dependencies and do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
