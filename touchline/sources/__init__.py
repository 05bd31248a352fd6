"""Readers and writers for Parquet tables, roster CSV files, exports and stored results."""
