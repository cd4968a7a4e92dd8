"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases the same way:

- A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- Cross-document operators require unique ids. They drop rows with a null id and deduplicate by id, keeping the
  row with the greatest text. The classifiers score every row without deduplicating.
- Other columns are never read. Operators that return the input rows pass these columns through, but overwrite
  any that has the same name as an output column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
