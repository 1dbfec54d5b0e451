"""Column expressions: scalar functions that stay inside Spark's generated code."""
