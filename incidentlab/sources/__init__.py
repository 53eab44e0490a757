"""Reading and writing incident tables: Parquet, CSV and JSON."""
