"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
