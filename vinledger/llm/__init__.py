"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with a bigint `doc_id` and a `text` column. Words are delimited by
ASCII whitespace, and null text is treated as empty. `queries` applies each operator to its
full input table. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
