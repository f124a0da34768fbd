"""Column expressions that use only built-in Spark functions, for both batch and streaming."""
