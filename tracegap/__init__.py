"""Analyse where on a qualifying lap each driver gains or loses time against the pole sitter.

``functions`` and ``operators`` provide generic building blocks, ``plans`` and ``learning``
implement the racing analyses as DataFrame transformations, ``sources`` reads and writes tables,
``jobs`` and ``streaming`` keep stored tables up to date, and ``queries`` provides entry points for
running these on a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so that this package does not
# need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
