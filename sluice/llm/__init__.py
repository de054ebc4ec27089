"""Operators that turn crawled pages, documents and chat logs into language-model training data.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries. Classes are
# serialized with all their methods, so those used in tasks must not call other parts of sluice.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
