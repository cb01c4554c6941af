"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with a `text` column, plus an integer `doc_id` for operators that compare
rows. Operators that add columns overwrite any with the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
