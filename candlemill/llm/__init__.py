"""Operators that turn raw text, web pages and embeddings into training data for language models.

Nothing else in candlemill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries but not candlemill itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
