"""Column expressions and small DataFrame helpers that use only Spark's built-in functions."""
