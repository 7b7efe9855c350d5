"""Column expressions based on Spark built-ins, for both batch and streaming DataFrames."""
