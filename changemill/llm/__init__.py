"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take DataFrames of documents, with an integer
``doc_id`` and a ``text`` column, and ``changemill.llm.queries`` applies each of them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
