"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""

from pyspark import cloudpickle

import martsmith

# Pickle the library by value so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(martsmith)
