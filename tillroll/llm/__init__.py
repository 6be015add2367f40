"""Text corpus preprocessing for model training: filtering, deduplication, scanning, tokenization and sharding.

The operators take DataFrames with `doc_id` and `text` columns; `jobs` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
