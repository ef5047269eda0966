"""Table sources: Parquet tables and delimited text."""
