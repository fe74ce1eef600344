"""Operators that prepare text and embeddings for training language models.

Text operators read the columns `doc_id` and `text`; vector operators read `vec_id` and `embedding`.
Additional input columns do not affect the operators, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
