"""pageflow: turn stored web pages and scraped observation text into clean, typed tables.

The package is a set of DataFrame -> DataFrame and Column -> Column functions that compose
with ``DataFrame.transform``:

- ``pageflow.functions``: native column expressions (timestamp and unit parsing, text
  stripping, URL normalisation) plus the one HTML extraction UDF.
- ``pageflow.operators``: relational building blocks (cleaning, extraction, reshaping,
  skew-safe sequence analysis, merges, clustering, forecasting).
- ``pageflow.sources``: readers and writers (Parquet tables, CSV folders, JDBC,
  the page fetcher).
- ``pageflow.plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``pageflow.streaming``: Structured Streaming versions of the ingest and cleaning jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (the page parser, the fetcher, the forecast solver) is
# shipped with each task by value, so executors need no copy of this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
