"""Operators that turn a raw text corpus into training data for language models.

A documents DataFrame has the columns ``doc_id`` and ``text``. Unless an operator says otherwise:

- null text is treated as an empty string, and text is never truncated;
- documents are identified by the composite key (``doc_id``, ``text``), so ids may be null or
  duplicated, and rows with the same key are treated identically;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
