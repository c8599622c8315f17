"""Aviation-accident analytics on Apache Spark.

Functions of this package that run inside Python workers (pandas UDFs,
``mapInPandas`` bodies, store clients) are pickled by value, so executors
run them without the package being installed on their machines.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
