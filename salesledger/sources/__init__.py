"""Readers of the report store and the rate feed."""

import sys

from pyspark import cloudpickle

# Tasks that write reports get this code from the job; executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
