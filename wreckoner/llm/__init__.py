"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore any
columns they do not reference. Unless an operator documents otherwise:

- null text is treated as an empty string;
- each input row produces one output row, and empty input produces an empty result;
- a document is identified by its ``doc_id`` and text. Duplicate rows get the same result, and a
  null ``doc_id`` sorts last.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and models by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
