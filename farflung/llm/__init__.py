"""Operators that prepare training data for language models. Nothing else imports this package."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
