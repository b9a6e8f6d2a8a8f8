"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialized with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
