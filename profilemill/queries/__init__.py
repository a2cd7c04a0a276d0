"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

A query runs one job end to end on the directory's tables (see :mod:`profilemill.sources.dataset`) without
modifying them. Job output is written to a new directory under ``spark.checkpoint.dir``. Additional
parameters have defaults suited to the sample data.

Each ``_sql`` module defines the expected results of the corresponding query module in DuckDB SQL, for the tests.
"""
