"""I/O for CSV, Parquet, text line tables, object stores and scratch directories."""
