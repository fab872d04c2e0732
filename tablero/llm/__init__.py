"""Preparing a text corpus for training a language model.

Each module holds one operator over the corpus (near-duplicates, repeated
passages, language, mixing, secrets, tokens, vector search, fingerprints, tool
calls, toxicity) with its general interface, and the job that applies it to
the tables under a root folder.

Per-document work runs in Python workers.  The code of this package travels
with the tasks, so executors need numpy, pandas and the small libraries that
an operator names, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
