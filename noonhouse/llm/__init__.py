"""Text preprocessing for LLM training: extraction, filtering, deduplication and encoding.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables.
"""

from pyspark import cloudpickle

import noonhouse

# Pickle this package by value so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(noonhouse)
