"""Text corpus preprocessing for language model training.

Each module defines one operator, which takes a DataFrame of documents with ``doc_id`` and ``text``
columns. ``queries`` applies the operators to a directory of datasets. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
