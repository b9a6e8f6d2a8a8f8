"""NumPy kernels that run on Arrow batches inside Spark tasks, for work poorly suited to column expressions.

Spark handles preprocessing, partitioning and postprocessing; each kernel only sees one bounded shard of the data.
"""

import sys

from pyspark import cloudpickle

from formcast import rules

# Pickle the kernels by value so that executors need only numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(rules)
