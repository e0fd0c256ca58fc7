"""Column expressions: parsing, formatting and decoding, JVM-side but for the loose decoding of rejected records.

Tasks carry the code of this subpackage with them, so executors need no copy of it.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
