"""Operators that prepare a corpus for training language models.

They take a DataFrame with a long ``doc_id`` and a string ``text``. The package is pickled by value,
so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
