"""Column expressions composed from Spark's built-in functions."""
