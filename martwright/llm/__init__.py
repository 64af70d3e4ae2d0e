"""Text preprocessing for language model training: filtering, deduplication, decontamination, mixing and formatting.

Operators take and return DataFrames. A documents table requires an integer ``doc_id`` and a ``text`` column; rows
with the same id are treated as duplicates. Other columns may have any name: they are ignored or passed through,
and overwritten if an operator outputs a column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
