"""Parquet, CSV and database readers with declared schemas, and atomic table writes."""
