"""Text corpus preprocessing for language-model training: deduplication, filtering, scoring and tokenization.

Text operators take a DataFrame with a `text` column, plus an integer `doc_id` where order matters. For all of them:

- Each input row produces one output row, including duplicates and rows with a null id. Empty input gives empty output.
- Null text is treated as an empty string. Text is never truncated.
- All input columns are preserved, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
