"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Functions that run on executors are serialised by value, so
workers need only numpy and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
