"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents, pages or vectors:
near-duplicates, sharding, repeated lines, benchmark leaks, main text of web
pages, byte-level tokens, toxic passages, URL judgement, licence notices and
exact vector search.  ``jobs`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
