"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Each operator has its own module and takes DataFrames; ``queries`` runs them over a directory of tables. The rest
of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
