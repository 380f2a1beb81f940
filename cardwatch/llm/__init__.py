"""Operators for preparing language-model training text.

Each module holds one operator on DataFrames of texts, pages or chats. Code that
runs in Python workers is shipped by value, so workers need no installed package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
