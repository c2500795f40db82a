"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Documents have `doc_id` and `text` columns. Other columns pass through regardless of name, except
  that an output column overwrites an input column with the same name.
- Rows with the same `doc_id` and `text` are duplicates of one document. A null ID is treated as a
  regular ID and sorts first.
- Empty input produces an empty result with the usual schema.
- Apart from floating-point rounding in sums, results depend only on the input rows and parameters,
  never on partitioning or cluster size.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
