"""Text corpus preparation for language model training: filtering, deduplication, mixing, scanning and tokenization.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text``. They select their required columns first, so extra
columns are ignored regardless of name. Null text is treated as empty, texts are never truncated, and an empty input
produces an empty output. Each operator documents how it handles null and duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
