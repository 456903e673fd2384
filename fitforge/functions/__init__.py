"""Column-level helpers: every function takes and returns Spark Columns."""
