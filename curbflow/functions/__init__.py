"""Column expressions that do not trigger Spark jobs or use Python UDFs."""
