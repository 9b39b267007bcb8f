"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
