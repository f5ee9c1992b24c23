"""Operators that prepare text corpora for language-model training.

Python functions of this package travel to the executors by value, so the executors need
numpy, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
