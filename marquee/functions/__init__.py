"""Column-expression helpers built from Spark built-ins (no Python UDFs)."""
