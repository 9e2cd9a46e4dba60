"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, ids may be null or duplicated, empty input produces empty output,
and columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
