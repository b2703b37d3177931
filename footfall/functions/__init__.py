"""Column expressions and small value types. Nothing here triggers a Spark job."""
