"""Operators that prepare text corpora for training language models.

They take a `documents` DataFrame (doc_id long, text, source, ...) and preserve any extra columns; an
output column replaces an input column of the same name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
