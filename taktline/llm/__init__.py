"""LLM corpus preprocessing: filtering, deduplication, PII redaction and tokenization.

Operators take a DataFrame of documents with a ``text`` column. Those that compare documents
also require an integer ``doc_id``. Unless documented otherwise:

- each input row produces one output row, so duplicates are preserved and empty input produces
  empty output;
- null text is treated as empty, and text is never truncated;
- the columns listed in ``keep`` (default: all) pass through unchanged, including nulls, except
  that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
