"""Preparation of training corpora for language models: filtering, deduplication, mixing, packing."""

import sys

from pyspark import cloudpickle

# The code that runs in tasks travels with them, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
