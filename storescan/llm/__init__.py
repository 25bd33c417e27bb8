"""Operators that turn crawled pages and documents into training data for language models.

Documents have `doc_id` and `text` columns; some operators also read `lang` and `source`. Operators
that add columns overwrite any with the same name and preserve the rest. Operators that return a
report read only the columns they specify. No other `storescan` package imports this one.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
