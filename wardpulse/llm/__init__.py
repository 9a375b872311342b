"""Operators that transform raw documents into training data for language models.

They take DataFrames with the columns ``doc_id`` (long) and ``text`` (string), and handle edge cases consistently:

- Extra columns pass through. An input column with the same name as an output column is overwritten.
- Null text is treated as an empty string, and text of any length is processed without truncation.
- An empty DataFrame produces an empty result with the usual schema.

Each operator documents how it handles null IDs, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
