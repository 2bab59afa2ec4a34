"""Operators that prepare text for training language models.

A documents table has an integer ``doc_id`` and a ``text`` column, and may have other columns. Null text is treated
as empty. Operators named ``with_...`` preserve all rows and columns, and their output columns overwrite any with
the same name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
