"""orgscope: a Spark-native catalog and report engine for news organizations' code-host accounts.

The package turns landed registry rows, account lookups, listing pages and stored
snapshots into a typed repository catalog, and reports on that catalog. Every
operator is a function from DataFrames to DataFrames built on Spark's built-in
functions, so Catalyst plans, prunes and distributes the work.

Layout:

* ``functions``  column expressions (handles, timestamps, topic text, hosts)
* ``sources``    table loading, CSV and JSON readers and writers
* ``operators``  registry, lookup, page, snapshot, catalog and report operators
* ``plans``      the jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
