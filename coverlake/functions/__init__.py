"""Column expressions based on Spark built-in functions, with no row-at-a-time Python UDFs."""
