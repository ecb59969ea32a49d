"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`tickloom.sources.tables`. Queries that write output
use a new directory under the session's shared directory (see :func:`tickloom.storage.new_workspace`).
"""
