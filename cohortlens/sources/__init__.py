"""Reading and writing: Parquet tables, raw CSV exports, typed CSV results."""
