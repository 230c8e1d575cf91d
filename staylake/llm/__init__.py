"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take DataFrames with the columns listed in their docstrings, usually `doc_id` and `text`. Additional
columns may have any name: scorers ignore them, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
