"""Operators that prepare text corpora for training language models.

They share these conventions:

- Documents are rows with `doc_id` and `text`. Ids may be null or duplicated, and every row counts as a document.
- Words are delimited by ASCII whitespace. Positions are zero-based code point offsets, with exclusive ends.
- An operator that adds columns passes all others through. An existing column with the same name is overwritten.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor reruns only its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
