"""Jobs and reports built from the operators.

Every public job function takes ``(spark, tables_dir)`` where ``tables_dir``
holds the landed tables as Parquet, and returns a lazy DataFrame.  The
DataFrame-level building blocks they use take DataFrames and can be reused
on any source.
"""
