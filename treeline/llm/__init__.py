"""Operations on large text corpora: quality, toxicity, duplicates, tokens, packing, sharding, pages.

The functions that run in Python workers are sent there by value, so the executors need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
