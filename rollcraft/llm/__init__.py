"""Operators for preparing language-model training text with Spark.

Nothing outside this package (and `corpus_pipeline.py`, which chains its
stages) imports it.  `jobs` holds one function per job; the other modules hold
the operators as `DataFrame -> DataFrame` functions.
"""

import sys

from ..session import ship_by_value

# Functions that run inside Arrow workers travel by value, so executors need
# only numpy and pyarrow, not this package.
ship_by_value(sys.modules[__name__])
