"""Reading raw tables with declared schemas, rule files, CSV export and stored Parquet tables."""
