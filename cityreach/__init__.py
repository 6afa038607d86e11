"""Urban accessibility analytics on Spark.

``plans`` and ``streaming`` contain the jobs, ``domain`` the shared business logic, ``operators`` the distributed
spatial, graph and ranking algorithms, ``functions`` the column expressions and ``sources`` all readers and
writers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
