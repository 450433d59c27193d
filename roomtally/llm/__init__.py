"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding.

Operators take their input column names as arguments. Those that return the input columns overwrite
any that share a name with an output column and pass the rest through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
