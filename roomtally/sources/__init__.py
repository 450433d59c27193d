"""Readers and writers for Parquet warehouses, the catalog, CSV files, databases and feeds."""
