"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame,
and beside it a job that applies it to a folder of Parquet tables.

The functions that run inside tasks are sent to the executors by value, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
