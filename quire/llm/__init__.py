"""Operators that prepare training text: filters, near-duplicate joins,
redaction, mixing, token output and packing.

Nothing else in the package imports this subpackage. Code that runs inside
tasks is shipped with them by value, so executors need PySpark, numpy, pyarrow
and (for token output and packing) tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
