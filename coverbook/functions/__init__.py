"""Column expressions implemented entirely with Spark's built-in functions."""
