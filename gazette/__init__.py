"""Address variants of a national gazetteer, built with Spark.

The package reads a raw address supply (CSV files of mixed record types),
splits it into typed record tables, and builds one flat table holding the
official, alternative, provisional, historical, business, postal and
floor-level spellings of every property's address, with checks and reports.

Python code that runs inside Spark tasks (archive and checksum readers) is
shipped with the tasks by value, so executors need PySpark, pandas and
pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
