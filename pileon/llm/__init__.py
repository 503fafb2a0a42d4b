"""Operators that prepare a corpus for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
