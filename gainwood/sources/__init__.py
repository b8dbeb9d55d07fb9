"""Table sources: Parquet tables, the census export-line parser and derived views."""
