"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions on DataFrames; ``jobs``
applies them to the tables of a data folder.  Work on whole texts runs in
Arrow batches with NumPy inside Spark tasks, or as native expressions.

Task functions travel to the executors with the job, so only the driver
needs this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
