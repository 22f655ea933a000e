"""All jobs and reports as ``(spark, data_dir)`` functions over a directory of input tables.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. The input directory is never modified. Each ``*_sql`` module contains the DuckDB
reference queries that the tests compare the corresponding PySpark module against.
"""
