"""Readers and writers for CSV files, Parquet directories and relational databases."""
