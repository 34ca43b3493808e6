"""Corpus preparation for language model training: filtering, deduplication, search and mixing.

Documents are rows with ``doc_id`` and ``text``. Operators that add columns preserve all input
columns regardless of name, and overwrite only those that match a documented output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
