"""Prepare text corpora for language model training. The rest of the library does not depend on it.

Some operators run numpy and Arrow code inside their tasks. That code is pickled by value, so the
executors need those libraries installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
