"""caseload: Spark-native analytics over police incident reports and their lookup tables.

The package turns raw incident, station, code-list, income and census tables into typed
columns and answers a family of reports with Spark's DataFrame and SQL APIs:

* ``caseload.functions`` - column expressions (parsing, labels, text matching, geometry)
* ``caseload.operators`` - DataFrame-to-DataFrame building blocks (merges, top-k, lookups,
  nearest-site assignment)
* ``caseload.sources`` - readers and writers for CSV, text lines and Parquet tables
* ``caseload.plans`` - end-to-end reports, each a DataFrame over the input tables
* ``caseload.streaming`` - Structured Streaming versions of the running counts

Reports are returned as DataFrames and run when an action is called. Building one may
run small, bounded jobs first (the size check and fetch of a lookup such as the code
list or the stations, a checkpoint of a reused intermediate); jobs that write say so.
"""

__version__ = "0.1.0"
