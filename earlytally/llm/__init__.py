"""Text corpus preprocessing for language model training.

Each module provides one DataFrame operator and a thin ``(spark, data_dir)`` job that applies it to
a whole table. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
