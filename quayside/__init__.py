"""Quayside ingests databases, workbooks, JSON files, buckets and versioned feeds with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in tasks by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
