"""Column expressions for parsing, arithmetic and formatting. Nothing here triggers a Spark job."""
