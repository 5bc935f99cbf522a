"""Text preprocessing for LLM training: filtering, deduplication, mixing and encoding.

Each operator is a DataFrame function in its own module, and `jobs` applies them to the tables in a
data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
