"""Operators that turn a text corpus into training data for language models.

All operators except chat formatting take a DataFrame with ``doc_id`` and ``text`` columns. Unless
documented otherwise, edge cases are handled as follows:

* Null text is treated as an empty string; nulls in other columns are treated as ordinary values.
* Text is never truncated, regardless of length.
* Rows with the same ``doc_id`` and ``text`` count as one document, and each receives its result.
* Operators that add columns preserve existing ones, overwriting any with a conflicting name.
* Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
