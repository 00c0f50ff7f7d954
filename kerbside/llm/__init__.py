"""Operators that turn a corpus of documents or conversations into language-model training data.

Spark handles partitioning, shuffles and joins. Within a task, text is processed as Arrow and NumPy
arrays, a few megabytes at a time. A *word* is a run of characters other than ASCII whitespace, and
null text is treated as empty. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
