"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`caseload.llm.queries`
applies each of them to a folder of Parquet tables. Nothing else in the library imports
this subpackage.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# The functions that run in Arrow batches travel with the job, so executors need no copy of
# the package.
register_pickle_by_value(sys.modules[__name__])
