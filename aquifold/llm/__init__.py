"""Operators that prepare a text corpus for training language models. The rest of the library does not use them."""

import sys

from pyspark import cloudpickle

# Pickle models and batch functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
