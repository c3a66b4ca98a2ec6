"""Operations for preparing text corpora and vectors for language-model training.

Each module holds one operation as functions over DataFrames; ``jobs`` applies them to whole
tables. Python functions of this package travel to the executors inside the job, so a
cluster needs numpy, pyarrow and xxhash, but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
