"""Operators that prepare a text corpus for language-model training.

A corpus is any DataFrame with the columns ``doc_id`` and ``text``. Extra columns may have any
name: reporting operators ignore them, and operators that return documents preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
