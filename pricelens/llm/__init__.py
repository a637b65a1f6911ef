"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Operators
that add columns preserve the input columns, overwriting any with the same name as an output.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
