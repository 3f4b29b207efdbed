"""NumPy kernels that run inside Spark tasks, on one Arrow batch at a time.

Comparing a row with hundreds of centres is a matrix product, which Spark SQL cannot express
efficiently. Parsing, statistics, grouping and ranking all stay in the JVM.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
