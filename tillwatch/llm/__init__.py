"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``queries`` applies them to stored
tables.  Functions that run inside Spark tasks are shipped by value, so
executors need numpy, pandas and regex but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
