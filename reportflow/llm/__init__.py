"""Prepare text corpora for language-model training.

Nothing else in the library depends on this package. Document and vector ids are integers
throughout. Each document must fit in a task's memory; groups, sources and tables need not.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
