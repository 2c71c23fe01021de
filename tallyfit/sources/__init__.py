"""I/O for CSV files, Parquet tables, saved models and the shared working directory."""
