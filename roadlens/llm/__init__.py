"""Corpus preparation for language-model training, as Spark jobs.

One module per operator. Operators take DataFrames and column names and
return DataFrames; the ``*_query(spark, folder)`` functions beside them apply
an operator to the stored tables of a folder.

Functions that run in tasks are shipped with them. Models that tasks share are
objects of this package, so executors need it on their path (``--py-files``).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
