"""Operators that turn raw pages, documents and conversations into language model training data.

Operators that add columns overwrite existing columns of the same name and pass all others
through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
