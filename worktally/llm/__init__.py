"""Operators that prepare text for training language models: deduplication, filtering, archiving and mixing.

Nothing else in the library imports this package. Its tasks run Python code that is pickled by value, so
executors need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
