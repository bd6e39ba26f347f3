"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Added columns overwrite input columns of the same name. All other columns are preserved.
- Empty input produces an empty result with the usual schema.
- Results are deterministic regardless of partitioning or task retries.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
