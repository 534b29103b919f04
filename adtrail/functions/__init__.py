"""Column-level building blocks built only from Spark's built-in expressions."""
