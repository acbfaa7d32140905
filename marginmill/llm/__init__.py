"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
