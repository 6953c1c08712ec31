"""I/O for landed tables, per-city CSV files, persisted Parquet tables and scratch storage."""
