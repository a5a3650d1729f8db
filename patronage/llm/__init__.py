"""Text corpus preparation for language model training: archiving, filtering, deduplication, mixing and packing.

A corpus is a DataFrame with `doc_id` and `text`. Operators read only the columns they explicitly reference, so
additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
