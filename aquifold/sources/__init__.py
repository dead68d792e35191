"""Readers for raw tables, paginated web APIs, delivered files and territory geometries."""

import sys

from pyspark import cloudpickle

# Pickle the workbook decoder and page fetcher by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
