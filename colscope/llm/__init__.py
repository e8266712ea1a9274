"""Operators that prepare a text corpus for training language models.

Operators select their inputs by column name (``doc_id`` and ``text`` for documents) and ignore all other columns,
so extra columns never cause name collisions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
