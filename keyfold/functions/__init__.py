"""Column expressions and user-function adapters.

Python functions defined in this package run inside Spark's Python workers.
The package is registered for pickling by value, so a UDF built here ships
its code with the task and executors need no separate install of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
