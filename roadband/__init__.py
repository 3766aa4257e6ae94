"""Road-accident risk scoring on Spark: ingest CSV files into a message log, score them and write keyed tables."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
