"""Operators that prepare text and embeddings for training language models. Nothing else in the library uses them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
# These functions must therefore not reference any other part of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
