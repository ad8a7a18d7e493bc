"""Operators that turn a text corpus into training data for language models.

Each module defines one DataFrame operator and a job that applies it to a data directory.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
