"""Operators that prepare text corpora for training language models: near-duplicate groups, licence
scans, token counts, shards, source mixing, benchmark decontamination, quality rules, toxicity,
language identification and repeated-line removal.

Each module holds one operator over DataFrames with its own parameters; ``queries`` applies them to
a folder of extracts.  Nothing else in the library imports this subpackage.

Functions that run in Python workers are shipped by value, so executors need only the third-party
packages they import.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
