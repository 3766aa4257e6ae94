"""Predefined pipelines over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

They only wire the directory's tables to the library's reports and jobs. A pipeline that writes output does so in a new
directory under ``spark.checkpoint.dir``, and returns the written data. Where a result can be expressed in SQL, ``sql/``
contains the equivalent DuckDB query.
"""
