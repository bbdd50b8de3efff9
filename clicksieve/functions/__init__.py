"""Column expressions for batch and streaming queries, using only built-in Spark functions."""
