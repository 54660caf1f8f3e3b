"""Operators that turn raw documents into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Empty input produces empty
output. Operators that add columns overwrite input columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
