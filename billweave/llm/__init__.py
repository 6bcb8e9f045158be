"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and token output."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages installed but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
