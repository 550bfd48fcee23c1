"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer `doc_id` and a `text` column, and returns all input
rows and columns plus its own output columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a document. `doc_id` may be null or duplicated; rows with the same `doc_id` and text
  are all kept and get the same result.
- Empty input produces empty output.
- An input column with the same name as an output column is overwritten. All other columns pass
  through unchanged.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
