"""Reading and writing the marketplace tables: Parquet lake, CSV exports,
catalog ingest and raw-table validation."""
