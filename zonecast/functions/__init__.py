"""Column expressions and small Spark jobs used by the operators."""
