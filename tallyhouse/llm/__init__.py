"""Operators that turn raw pages and documents into training data for language models.

Each module implements one DataFrame transformation, and ``queries`` runs them on a data
directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
