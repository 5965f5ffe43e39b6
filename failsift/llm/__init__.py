"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Functions that describe
documents read only the columns they need and return their own schema. Functions named ``drop_*``
preserve the input columns. Extra input columns therefore never cause name collisions. Null text is
treated as empty, text is never truncated, and empty input produces an empty result with the usual
schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
