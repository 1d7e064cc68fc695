"""Built-in queries over an archived crawl. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder contains the tables defined in ``linkrank.sources.archive``. Jobs that write data use a new
directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query is an independent
reference implementation in DuckDB SQL, and the tests compare the two results.
"""
