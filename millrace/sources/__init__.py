"""Parquet, CSV and JDBC I/O for reading the planning system's extracts and writing result tables."""
