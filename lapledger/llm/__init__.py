"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and all follow these rules:

- Null text is treated as empty. In any other column, null is a distinct value that compares equal to other nulls.
- Every row is a document. Ids may be null or non-unique; identical rows are duplicates and get the same result.
- Operators that add columns overwrite any of the same name and pass the others through. Reports ignore extra columns.
- Text is never truncated. Several copies of a single text must fit in a task's memory.
- Empty input returns an empty DataFrame with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
