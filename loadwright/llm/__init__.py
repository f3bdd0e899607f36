"""Operators that prepare a text corpus for training: filtering, deduplication, search, tokenization and sharding.

Text operators read the `doc_id` and `text` columns. Operators that return the input columns overwrite any whose
name matches an output column and pass the rest through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
