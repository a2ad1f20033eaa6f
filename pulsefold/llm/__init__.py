"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Every operator takes DataFrames and documents
how it handles nulls, empty strings, duplicate rows and extra columns.
"""

from pyspark import cloudpickle

import pulsefold

# Serialize the library's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(pulsefold)
