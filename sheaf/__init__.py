"""sheaf: analytics jobs on Spark DataFrames.

The package is a library of ``DataFrame -> DataFrame`` operators and of
named jobs built from them:

* ``sheaf.sources``   readers and writers (delimited text, nested records,
  packed binary edges, catalog tables, idempotent upsert tables).
* ``sheaf.functions`` column-expression helpers (tokens, scales, flags,
  hashing, formatting).
* ``sheaf.operators`` relational, reshaping, text-search, graph and
  machine-learning operators.
* ``sheaf.plans``     the named jobs over a folder of Parquet tables.
* ``sheaf.streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
