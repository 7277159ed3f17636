"""Text corpus preparation for language model training: filtering, cleaning, scoring and batching.

Documents are rows with ``doc_id`` and ``text`` columns. An operator's output column overwrites any input
column of the same name; other input columns never affect the result, regardless of their names.
Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
