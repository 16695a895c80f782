"""Column expressions. All use built-in Spark functions, avoiding Python UDF overhead."""
