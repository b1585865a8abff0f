"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Documents are rows with an integer
``doc_id`` and a ``text``. Every operator treats null text as an empty string, processes texts in
full, ignores unrelated columns, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
