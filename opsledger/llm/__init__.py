"""Preparing text corpora for language-model training: deduplication, filtering, packing and storage.

Tasks carry the code of this subpackage with them, so executors need no copy of it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
