"""lakecask: layered (bronze, silver, gold) directory tables built as Spark jobs.

The library lands raw records from a paged directory API, conforms them to a
declared all-text schema, publishes partitioned Parquet tables to the Spark
catalog, pseudonymises sensitive columns, checks keys in one pass, builds grouped
summaries and keeps a run ledger that tells which daily stages are due.

Sub-packages:

* ``functions`` - column expressions (hashing, normalisation, JSON page parsing).
* ``sources``   - readers and writers: Parquet tables, JSON landing, catalog, API source.
* ``operators`` - DataFrame-to-DataFrame transformations and checks.
* ``plans``     - jobs that read named tables from a folder and compose operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
