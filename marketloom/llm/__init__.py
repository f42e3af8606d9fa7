"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Extra columns of any name are
allowed. Null text is treated as empty, long text is never truncated, and empty input produces an empty
result. Words are delimited by ASCII whitespace.

Intermediate results are written to ``spark.checkpoint.dir`` as Parquet, so losing an executor only requires
rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
