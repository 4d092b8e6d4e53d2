"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nulls, duplicate rows and
empty input are allowed. Other columns are ignored or passed through; output columns overwrite existing columns of
the same name. Intermediate tables are written to the session's shared directory, so losing an executor only requires
rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
